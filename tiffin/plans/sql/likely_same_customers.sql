WITH names AS (
    SELECT customer_name AS name, count(*) AS accounts, regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS form
    FROM customers GROUP BY customer_name
), pieces AS (
    SELECT DISTINCT name, accounts, substr(form, place::INTEGER, 3) AS piece
    FROM (SELECT *, unnest(range(1, greatest(length(form) - 1, 2))) AS place FROM names)
), sizes AS (
    SELECT name, accounts, count(*) AS n FROM pieces GROUP BY ALL
), shared AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS common
    FROM pieces a JOIN pieces b ON a.piece = b.piece AND a.name < b.name GROUP BY ALL
)
SELECT name_a, name_b, common / (a.n + b.n - common) AS similarity, a.accounts AS accounts_a, b.accounts AS accounts_b
FROM shared JOIN sizes a ON a.name = name_a JOIN sizes b ON b.name = name_b
WHERE 5 * common >= 4 * (a.n + b.n - common)
