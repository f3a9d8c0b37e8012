WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id,
           CASE WHEN contains(url, '://') THEN split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1)
                ELSE '' END AS address
    FROM pages
), parts AS (
    SELECT row_number() OVER () AS number, page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM addresses
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.number ORDER BY length(r.host || r.path) DESC) = 1
