-- uses: clean_orders
SELECT *, reordered_within_30_days AS repeated FROM clean_orders WHERE repeated IS NOT NULL
