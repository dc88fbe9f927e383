-- The two extracts that a reload compares: an earlier one, and one that sees everything.
SELECT * FROM (VALUES (1, TIMESTAMP '2025-07-01'), (2, TIMESTAMP 'infinity')) AS days(run, cutoff)
