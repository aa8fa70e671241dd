"""Registry mapping CLI command names to corpus jobs."""

from tillhouse.llm import (
    bpe,
    decontamination,
    fingerprints,
    hard_negatives,
    language_id,
    language_model,
    licenses,
    line_dedup,
    near_duplicates,
    quality,
    secret_scan,
    token_files,
    vector_codes,
)

COMMANDS = {
    "grade-quality": quality.grade_from_labels,
    "identify-languages": language_id.identify_languages,
    "score-perplexity": language_model.score_with_held_out,
    "duplicate-classes": near_duplicates.duplicate_classes,
    "drop-near-duplicates": near_duplicates.drop_near_duplicates,
    "list-repeated-lines": line_dedup.list_repeated_lines,
    "find-repeated-lines": line_dedup.find_repeated_lines,
    "drop-repeated-lines": line_dedup.drop_repeated_lines,
    "find-leaks": decontamination.find_leaks,
    "drop-contaminated": decontamination.drop_contaminated,
    "find-secrets": secret_scan.find_secrets,
    "redact-secrets": secret_scan.redact_secrets,
    "report-licenses": licenses.license_report,
    "fingerprint": fingerprints.fingerprint_documents,
    "compare-fingerprints": fingerprints.compare_fingerprints,
    "bpe-encode": bpe.encode,
    "bpe-decode": bpe.decode,
    "write-token-files": token_files.write_token_files,
    "read-token-files": token_files.read_token_files,
    "mine-hard-negatives": hard_negatives.mine_hard_negatives,
    "compress-vectors": vector_codes.compress_vectors,
    "restore-vectors": vector_codes.restore_vectors,
}
