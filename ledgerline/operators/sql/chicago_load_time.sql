-- Load time as America/Chicago wall-clock time.
SELECT id, budget_id, timezone('America/Chicago', load_timestamp) AS load_timestamp_ct FROM ledger_txns
