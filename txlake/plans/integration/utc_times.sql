-- uses: aligned_transactions
SELECT source_system, transaction_id, utc_time, time_quality FROM aligned_transactions
