SELECT count(*) AS buyers, count(*) FILTER (total_purchases > 1) AS repeat_buyers,
       count(*) FILTER (total_purchases > 5) AS power_users,
       ((2000 * repeat_buyers + buyers) // nullif(2 * buyers, 0) * 0.1)::DECIMAL(18, 1)
           AS repeat_buyer_pct
FROM $customers_mart
WHERE total_purchases > 0
