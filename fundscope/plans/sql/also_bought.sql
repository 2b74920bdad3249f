WITH buyers AS (
    SELECT DISTINCT p.user_id, p.funding_id
    FROM purchases p
    JOIN fundings f USING (funding_id)
    WHERE f.status = '진행중' AND f.store_id IN (SELECT store_id FROM stores)
),
sizes AS (SELECT funding_id, count(*) AS n FROM buyers GROUP BY funding_id),
pairs AS (
    SELECT a.funding_id, b.funding_id AS other_id, count(*) AS shared_buyers
    FROM buyers a
    JOIN buyers b ON a.user_id = b.user_id AND a.funding_id <> b.funding_id
    GROUP BY ALL
),
scored AS (
    SELECT p.*, shared_buyers / sqrt(x.n * y.n) AS similarity
    FROM pairs p
    JOIN sizes x ON x.funding_id = p.funding_id
    JOIN sizes y ON y.funding_id = p.other_id
)
SELECT
    funding_id,
    CAST(row_number() OVER (PARTITION BY funding_id ORDER BY round(similarity, 9) DESC, other_id) AS INTEGER) AS rank,
    other_id,
    shared_buyers,
    similarity
FROM scored
QUALIFY rank <= 10
