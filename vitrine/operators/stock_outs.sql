-- Periods in which a variant's ledger balance is 0 or less.
WITH instants AS (
  SELECT variant_id, created_at AS t, sum(quantity_delta) AS delta FROM inventory_movements GROUP BY ALL
), balances AS (
  SELECT *, sum(delta) OVER (PARTITION BY variant_id ORDER BY t) AS balance FROM instants
), states AS (
  SELECT *, lag(balance <= 0) OVER (PARTITION BY variant_id ORDER BY t) AS was_out FROM balances
), periods AS (
  SELECT *, count(*) FILTER (balance <= 0 AND was_out IS NOT TRUE) OVER (PARTITION BY variant_id ORDER BY t) AS period FROM states
)
SELECT variant_id, min(t) AS out_since, min(t) FILTER (balance > 0) AS back_at,
  CAST(min(balance) FILTER (balance <= 0) AS BIGINT) AS lowest_balance
FROM periods WHERE period > 0 GROUP BY variant_id, period
