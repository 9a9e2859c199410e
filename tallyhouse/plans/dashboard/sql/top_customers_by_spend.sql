SELECT (row_number() OVER (ORDER BY round(sum(o_totalprice) * 100) DESC, c_custkey))::INT
           AS rank_no,
       c_custkey, c_name, sum(o_totalprice) AS total_spend, count(*) AS order_count
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE isfinite(o_totalprice)
GROUP BY c_custkey, c_name
QUALIFY rank_no <= 5
