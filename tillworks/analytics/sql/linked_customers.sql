WITH RECURSIVE pairs AS (
    SELECT min(customer_id) AS low, max(customer_id) AS high
    FROM raw_transactions
    WHERE trim(transaction_id, ' ') != '' AND trim(customer_id, ' ') != ''
      AND customer_id != 'C-WALKIN'
    GROUP BY transaction_id
    HAVING count(DISTINCT customer_id) = 2
),
links(customer_id, neighbour) AS (SELECT low, high FROM pairs UNION SELECT high, low FROM pairs),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
