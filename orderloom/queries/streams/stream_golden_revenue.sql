-- uses: revenue_by_golden_name
SELECT restaurant, orders, revenue_inr FROM revenue_by_golden_name
