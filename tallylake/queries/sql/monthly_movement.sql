-- uses: movement_backfill
SELECT * FROM movement_backfill WHERE month = '2021-06-01'
