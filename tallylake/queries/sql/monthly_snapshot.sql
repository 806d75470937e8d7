-- uses: snapshot_backfill
SELECT * FROM snapshot_backfill WHERE month = '2021-06-01'
