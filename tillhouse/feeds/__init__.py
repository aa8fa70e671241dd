"""Batch jobs for daily text file feeds, with one module per record type.

Each job validates raw lines against a declared layout. If a `rejects` directory is given, the job
also quarantines invalid lines there, with their source file and line number, and logs the count.
"""
