-- uses: snapshot_backfill
SELECT * FROM snapshot_backfill WHERE status IN ('active', 'non_renewing')
