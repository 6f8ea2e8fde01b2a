-- The charges that the risk model scores, with their true outcome.
SELECT transaction_id, was_denied FROM $denied_charges WHERE post_date >= DATE '2024-01-01'
