-- The AUC comes from the rank sum of the repaid loans, ties sharing their mean rank.
-- uses: rated_extract
WITH scores AS (
    SELECT outcome, unnest(['full', 'at_issue']) AS variant,
        unnest([loan_score, loan_score - payment_history_pts - 0.35 * loan_status_pts]) AS score
    FROM rated_extract
    WHERE loan_score IS NOT NULL AND outcome IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS mean_rank,
        sum(1 - outcome) OVER upward / nullif(sum(1 - outcome) OVER whole, 0)
            - sum(outcome) OVER upward / nullif(sum(outcome) OVER whole, 0) AS gap
    FROM scores
    WINDOW whole AS (PARTITION BY variant), upward AS (PARTITION BY variant ORDER BY score)
)
SELECT variant, count(*) FILTER (outcome = 0) AS paid, count(*) FILTER (outcome = 1) AS charged_off,
    (sum(mean_rank) FILTER (outcome = 0) - paid * (paid + 1) / 2) / nullif(paid * charged_off, 0)
        AS auc,
    max(abs(gap)) AS ks
FROM (VALUES ('full'), ('at_issue')) AS variants(variant)
LEFT JOIN ranked USING (variant)
GROUP BY variant
