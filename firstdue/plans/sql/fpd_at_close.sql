-- The snapshots of the first due month, flagged if past due.
-- uses: portfolio_build
SELECT * RENAME (snapshot_date AS close_date), if(dpd > 0, 'Si', 'No') AS fpd
FROM portfolio_build
WHERE date_trunc('month', snapshot_date) = date_trunc('month', first_due)
