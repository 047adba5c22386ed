-- DuckDB check. Each language's 2,000 phrases whose weakest cut holds together best.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS piece
  FROM documents
), counts AS (
  SELECT lang, piece[start:start + size - 1] AS words, count(*) AS f
  FROM (SELECT *, unnest([1, 2, 3, 4]) AS size
        FROM (SELECT *, generate_subscripts(piece, 1) AS start FROM pieces))
  WHERE start + size - 1 <= len(piece)
  GROUP BY ALL
), candidates AS (
  SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), parts AS (
  SELECT lang, a, len(words) AS size,
    unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
  FROM candidates
), scored AS (
  SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
    (2000000 * a::HUGEINT // (head.f + tail.f))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
  JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
  JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
  WHERE NOT EXISTS (
    FROM parts p
    WHERE p.lang = c.lang AND part = c.words AND size > len(c.words) AND 100 * p.a >= 80 * c.a)
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
), totals AS (
  SELECT lang, sum(len(piece))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
