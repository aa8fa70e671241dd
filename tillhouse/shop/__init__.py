"""Web shop reports: orders, order items, the product catalogue and auction bids."""
