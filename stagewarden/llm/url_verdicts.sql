-- DuckDB check. Per page, the longest site rule that fits, else the last unwanted pattern by name.
WITH parts AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
    lower(regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1)) AS address
  FROM pages
), sites(verdict, site, prefix) AS (
  VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
    ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), unwanted(pattern, regex) AS (
  SELECT '^' || word || '^', '(^|[^a-z0-9])' || word || '([^a-z0-9]|$)'
  FROM unnest(['casino', 'poker', 'bets', 'pills', 'adult', 'xxx', 'spam']) AS words(word)
  UNION ALL VALUES
    ('||ads^', '^([^/?#]*\.)?ads([^a-z0-9]|$)'),
    ('/wp-login.php^', '/wp-login\.php([^a-z0-9]|$)'),
    ('/cart/*^checkout^', '/cart/.*[^a-z0-9]checkout([^a-z0-9]|$)')
), judged AS (
  SELECT *,
    (SELECT arg_max({'rule': site || prefix, 'verdict': verdict}, length(site || prefix))
     FROM sites WHERE suffix('.' || host, '.' || site) AND starts_with(path, prefix)) AS by_site,
    (SELECT max(pattern) FROM unwanted WHERE regexp_matches(address, regex)) AS by_pattern
  FROM parts
)
SELECT page_id, host, path, by_site.rule,
  coalesce(by_site.verdict, if(by_pattern IS NULL, 'allow', 'block')) AS verdict,
  if(by_site IS NULL, by_pattern, NULL) AS pattern
FROM judged
