-- Changes committed after everything that had arrived at the first start.
SELECT * FROM oracle_changes
WHERE commit_scn > (
    SELECT coalesce(max(commit_scn), -1) FROM oracle_changes
    WHERE arrived_at < TIMESTAMPTZ '2023-01-12 20:00:00+00'
)
