"""The jobs' results stated as plain SQL, for testing the Spark jobs.

Each constant is one DuckDB query over the source tables registered as views
under their own names (``rating_log``, ``rating_lines``, ``movie_lines``,
``rating_sheets``).  They are written the direct way -- windows over whole
tables, rows x grid for the penalty sweep, every user x movie pair for
recommendations -- so they check the scalable Spark plans independently.
Shared steps are common table expressions composed below.
"""

from __future__ import annotations

# -- shared steps ----------------------------------------------------------

_CLEAN = r"""
feed_valid AS (
  SELECT * FROM rating_log
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    AND rated_at > 0 AND rated_at < 4102444800
),
clean AS (
  SELECT user_id, item_id, rating, rated_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rated_at
                                 ORDER BY received_at DESC, rating DESC) AS rn
    FROM feed_valid) WHERE rn = 1
)"""

_LINES = r"""
line_fields AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''), '::') AS f
  FROM rating_lines
),
line_typed AS (
  SELECT file_name, line_no, line, len(f) AS nf,
         trim(f[1], ' ') AS u, trim(f[2], ' ') AS i, trim(f[3], ' ') AS r, trim(f[4], ' ') AS t
  FROM line_fields
),
line_checked AS (
  SELECT file_name, line_no, line,
         CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(i, '[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(r, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN TRY_CAST(r AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS rated_at,
         nf
  FROM line_typed
),
line_ratings AS (
  SELECT file_name, line_no, user_id, item_id, rating, rated_at FROM line_checked
  WHERE nf = 4 AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2)
    AND rated_at > 0 AND rated_at < 4102444800
)"""

_CATALOG = r"""
movie_fields AS (
  SELECT line_no,
         string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', ''), '::') AS f
  FROM movie_lines
),
movie_typed AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(trim(f[1], ' '), '[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS item_id,
         trim(coalesce(f[2], ''), ' ') AS title,
         trim(CASE WHEN len(f) >= 3 THEN array_to_string(f[3:], '::') ELSE '' END, ' ') AS genres
  FROM movie_fields
),
catalog AS (
  SELECT item_id, title, genres,
         TRY_CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY line_no) AS rn
        FROM movie_typed WHERE item_id IS NOT NULL) WHERE rn = 1
)"""

_FACTS = r"""
ratings_all AS (
  SELECT user_id, item_id, rating, rated_at, 1 AS from_feed FROM clean
  UNION ALL
  SELECT user_id, item_id, rating, rated_at, 0 AS from_feed FROM line_ratings
),
ratings AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rated_at
                                 ORDER BY from_feed DESC, rating DESC) AS rn
    FROM ratings_all) WHERE rn = 1
),
facts AS (
  SELECT r.user_id, r.item_id, r.rating, r.rated_at, c.title, c.genres, c.release_year,
         CAST(year(epoch_ms(r.rated_at * 1000)) AS INTEGER) AS rating_year,
         CAST(year(epoch_ms(r.rated_at * 1000)) AS INTEGER) - c.release_year AS year_diff
  FROM ratings r LEFT JOIN catalog c ON r.item_id = c.item_id
)"""


def _holdout(name: str, source: str, seed: int, tenths: int) -> str:
    """Stratified holdout of ``tenths``/10 of ``source`` by smallest seeded digest."""
    return rf"""
{name}_breaks AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM {source}
),
{name}_keyed AS (
  SELECT s.*,
         CAST(1 + len(list_filter(b[2:len(b) - 1], lambda x: s.rating > x)) AS INTEGER) AS stratum,
         '{seed}:' || s.user_id || ':' || s.item_id || ':' || s.rated_at AS key_text
  FROM {source} s, {name}_breaks
),
{name} AS (
  SELECT * EXCLUDE (rn, m, key_text), rn <= ({tenths} * m + 9) // 10 AS holdout FROM (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5(key_text), key_text) AS rn,
              count(*) OVER (PARTITION BY stratum) AS m
    FROM {name}_keyed)
)"""


_SPLITS = _holdout("outer_marked", "facts", 1, 1) + r""",
outer_kept AS (SELECT * FROM outer_marked WHERE NOT holdout),
validation_split AS (
  SELECT o.*, CASE WHEN NOT holdout THEN 'development'
                   WHEN user_id IN (SELECT user_id FROM outer_kept) AND item_id IN (SELECT item_id FROM outer_kept)
                   THEN 'validation' ELSE 'development' END AS split
  FROM outer_marked o
),
development AS (
  SELECT user_id, item_id, rating, rated_at, title, genres, release_year, rating_year, year_diff
  FROM validation_split WHERE split = 'development'
),
validation AS (
  SELECT user_id, item_id, rating, rated_at, title, genres, release_year, rating_year, year_diff
  FROM validation_split WHERE split = 'validation'
),""" + _holdout("inner_marked", "development", 2, 2) + r""",
inner_kept AS (SELECT * FROM inner_marked WHERE NOT holdout),
test_split AS (
  SELECT i.*, CASE WHEN NOT holdout THEN 'train'
                   WHEN user_id IN (SELECT user_id FROM inner_kept) AND item_id IN (SELECT item_id FROM inner_kept)
                   THEN 'test' ELSE 'dropped' END AS split
  FROM inner_marked i
),
train AS (SELECT * FROM test_split WHERE split = 'train'),
test AS (SELECT * FROM test_split WHERE split = 'test')"""

_BASE = "WITH " + ",".join([_CLEAN, _LINES, _CATALOG, _FACTS])
_WITH_SPLITS = _BASE + "," + _SPLITS


def _fit(prefix: str, rows: str, penalties: tuple) -> str:
    """Four-stage additive fit of ``rows`` as CTEs ``{prefix}_mu``, ``_bi``, ``_bu``, ``_bg``, ``_bt``."""
    l1, l2, l3, l4 = penalties
    return rf"""
{prefix}_mu AS (SELECT avg(rating) AS mu FROM {rows}),
{prefix}_bi AS (
  SELECT item_id, count(*) AS n, sum(rating - mu) / (count(*) + {l1}) AS effect
  FROM {rows}, {prefix}_mu GROUP BY item_id
),
{prefix}_r1 AS (
  SELECT t.*, t.rating - mu - bi.effect AS r
  FROM {rows} t, {prefix}_mu JOIN {prefix}_bi bi ON t.item_id = bi.item_id
),
{prefix}_bu AS (SELECT user_id, count(*) AS n, sum(r) / (count(*) + {l2}) AS effect FROM {prefix}_r1 GROUP BY user_id),
{prefix}_r2 AS (
  SELECT t.*, t.r - bu.effect AS r2 FROM {prefix}_r1 t JOIN {prefix}_bu bu ON t.user_id = bu.user_id
),
{prefix}_bg AS (SELECT genres, count(*) AS n, sum(r2) / (count(*) + {l3}) AS effect FROM {prefix}_r2 GROUP BY genres),
{prefix}_r3 AS (
  SELECT t.*, t.r2 - bg.effect AS r3 FROM {prefix}_r2 t JOIN {prefix}_bg bg ON t.genres IS NOT DISTINCT FROM bg.genres
),
{prefix}_bt AS (SELECT year_diff, count(*) AS n, sum(r3) / (count(*) + {l4}) AS effect FROM {prefix}_r3 GROUP BY year_diff)"""


def _score(prefix: str, rows: str, stages: int = 4) -> str:
    """SELECT scoring ``rows`` with the fit ``prefix``; pred null when a key lacks an effect."""
    parts = ["mu", "bi.effect", "bu.effect", "bg.effect", "bt.effect"][: stages + 1]
    joins = [
        f"LEFT JOIN {prefix}_bi bi ON s.item_id = bi.item_id",
        f"LEFT JOIN {prefix}_bu bu ON s.user_id = bu.user_id",
        f"LEFT JOIN {prefix}_bg bg ON s.genres IS NOT DISTINCT FROM bg.genres",
        f"LEFT JOIN {prefix}_bt bt ON s.year_diff IS NOT DISTINCT FROM bt.year_diff",
    ][:stages]
    return f"SELECT s.*, {' + '.join(parts)} AS pred FROM {rows} s CROSS JOIN {prefix}_mu " + " ".join(joins)


def _rmse_select(rows: str, pred: str = "pred") -> str:
    return (
        f"SELECT count(*) AS n, count(*) FILTER (WHERE {pred} IS NULL) AS n_unscored, "
        f"CASE WHEN count(*) FILTER (WHERE {pred} IS NULL) = 0 THEN sqrt(avg(({pred} - rating) * ({pred} - rating))) END AS rmse "
        f"FROM {rows}"
    )


# -- ingest ------------------------------------------------------------------

INGEST_RATING_FEED = "WITH " + _CLEAN + """
SELECT user_id, item_id, rating, rated_at, received_at FROM clean"""

PARSE_RATING_LINES = "WITH " + _LINES + """
SELECT file_name, line_no, user_id, item_id, rating, rated_at FROM line_ratings"""

PARSE_MOVIE_CATALOG = "WITH " + _CATALOG + """
SELECT item_id, title, genres, release_year FROM catalog"""

BUILD_RATING_FACTS = _BASE + """
SELECT user_id, item_id, rating, rated_at, title, genres, release_year, rating_year, year_diff FROM facts"""

INGEST_QUALITY_REPORT = _BASE + """,
counts AS (
  SELECT 'rating_log' AS source, 'accepted' AS outcome, (SELECT count(*) FROM clean) AS rows
  UNION ALL SELECT 'rating_log', 'rejected', (SELECT count(*) FROM rating_log) - (SELECT count(*) FROM feed_valid)
  UNION ALL SELECT 'rating_log', 'collapsed', (SELECT count(*) FROM feed_valid) - (SELECT count(*) FROM clean)
  UNION ALL SELECT 'rating_lines', 'accepted', (SELECT count(*) FROM line_ratings)
  UNION ALL SELECT 'rating_lines', 'rejected', (SELECT count(*) FROM rating_lines) - (SELECT count(*) FROM line_ratings)
  UNION ALL SELECT 'movie_lines', 'accepted', (SELECT count(*) FROM catalog)
  UNION ALL SELECT 'movie_lines', 'rejected', (SELECT count(*) FROM movie_typed WHERE item_id IS NULL)
  UNION ALL SELECT 'movie_lines', 'collapsed', (SELECT count(*) FROM movie_typed WHERE item_id IS NOT NULL) - (SELECT count(*) FROM catalog)
)
SELECT source, outcome, CAST(rows AS BIGINT) AS rows FROM counts WHERE rows > 0"""

LATEST_RATING_PER_PAIR = "WITH " + _CLEAN + """
SELECT user_id, item_id, rating, rated_at, first_rated_at, times_rated FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, received_at DESC, rating DESC) AS rn,
            min(rated_at) OVER (PARTITION BY user_id, item_id) AS first_rated_at,
            count(*) OVER (PARTITION BY user_id, item_id) AS times_rated
  FROM clean) WHERE rn = 1"""

FACT_PREVIEW = BUILD_RATING_FACTS + " ORDER BY user_id, item_id, rated_at LIMIT 10"

ITEM_ATTRIBUTES_FROM_FACTS = _BASE + """
SELECT item_id, max(genres) AS genres, max(release_year) AS release_year, count(*) AS n_ratings
FROM facts GROUP BY item_id"""

GLOBAL_RATING_STATS = _BASE + """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT genres) AS n_genres, avg(rating) AS mean_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, max(user_id) AS max_user_id, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at
FROM facts"""

ITEM_RATING_STATS = _BASE + """
SELECT f.item_id, c.title, count(*) AS n, avg(f.rating) AS mean_rating
FROM facts f LEFT JOIN catalog c ON f.item_id = c.item_id GROUP BY f.item_id, c.title"""

USER_RATING_STATS = _BASE + """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM facts GROUP BY user_id"""

RATING_MATRIX_DENSITY = _BASE + """,
d AS (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
             (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM facts)) AS n_pairs FROM facts)
SELECT n_users, n_items, n_pairs, n_users * n_items AS cells,
       n_pairs / (n_users * n_items) AS density, 100 * (1 - n_pairs / (n_users * n_items)) AS unknown_pct
FROM d"""

# -- splits ------------------------------------------------------------------

STRATIFIED_HOLDOUT = _BASE + "," + _holdout("marked", "facts", 1, 1) + """
SELECT user_id, item_id, rated_at, stratum, holdout FROM marked"""

HOLDOUT_VALIDATION_SPLIT = _WITH_SPLITS + """
SELECT user_id, item_id, rated_at, split FROM validation_split"""

HOLDOUT_TEST_SPLIT = _WITH_SPLITS + """
SELECT user_id, item_id, rated_at, split FROM test_split"""

SAMPLE_RATINGS = _WITH_SPLITS + """
SELECT user_id, item_id, rated_at, year_diff, rating FROM (
  SELECT *, row_number() OVER (ORDER BY md5(k), k) AS rn FROM (
    SELECT *, '4:' || user_id || ':' || item_id || ':' || rated_at AS k FROM development))
WHERE rn <= 1000000"""

AGE_RATING_SAMPLE = SAMPLE_RATINGS

_GUESS = """
guesses AS (
  SELECT user_id, item_id, rated_at, rating,
         0.5 * (1 + CAST('0x' || substr(md5('3:' || user_id || ':' || item_id || ':' || rated_at), 1, 8) AS UBIGINT) % 10) AS guess
  FROM test
)"""

RANDOM_RATING_GUESS = _WITH_SPLITS + "," + _GUESS + """
SELECT user_id, item_id, rated_at, rating, CAST(guess AS DOUBLE) AS guess FROM guesses"""

BASELINE_RANDOM_RMSE = _WITH_SPLITS + "," + _GUESS + """
SELECT count(*) AS n, sqrt(avg((guess - rating) * (guess - rating))) AS rmse FROM guesses"""

BASELINE_MEAN_RMSE = _WITH_SPLITS + """,
m AS (SELECT avg(rating) AS mu FROM train)
SELECT mu, count(*) AS n, sqrt(avg((mu - rating) * (mu - rating))) AS rmse FROM test, m GROUP BY mu"""

# -- exploration on development -----------------------------------------------

GENRE_RATING_STATS = _WITH_SPLITS + """
SELECT genres, count(*) AS n, avg(rating) AS mean_rating FROM development GROUP BY genres"""

SUPPORTED_GENRES = GENRE_RATING_STATS + " HAVING count(*) > 500"

BEST_GENRES = _WITH_SPLITS + """,
s AS (SELECT genres, count(*) AS n, avg(rating) AS mean_rating FROM development GROUP BY genres HAVING count(*) > 500)
SELECT genres, n, mean_rating, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY round(mean_rating, 9) DESC) AS INTEGER) AS rank FROM s) WHERE rank <= 5"""

WORST_GENRES = _WITH_SPLITS + """,
s AS (SELECT genres, count(*) AS n, avg(rating) AS mean_rating FROM development GROUP BY genres HAVING count(*) > 500)
SELECT genres, n, mean_rating, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY round(mean_rating, 9) ASC) AS INTEGER) AS rank FROM s) WHERE rank <= 5"""

MOST_RATED_ITEMS = _WITH_SPLITS + """,
s AS (SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM development GROUP BY item_id)
SELECT s.item_id, c.title, n, mean_rating, rank FROM (
  SELECT *, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM s) s
LEFT JOIN catalog c ON s.item_id = c.item_id WHERE rank <= 10"""

MEAN_RATING_BY_AGE = _WITH_SPLITS + """
SELECT year_diff, count(*) AS n, avg(rating) AS mean_rating FROM (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY md5(k), k) AS rn FROM (
    SELECT *, '4:' || user_id || ':' || item_id || ':' || rated_at AS k FROM development)) WHERE rn <= 1000000)
GROUP BY year_diff"""


def _histogram(values: str) -> str:
    return _WITH_SPLITS + rf""",
vals AS ({values}),
v AS (SELECT x FROM vals WHERE x IS NOT NULL),
r AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS cnt, (max(x) - min(x)) / 29.0 AS w FROM v),
binned AS (SELECT CAST(ceil(x / w - 0.5) AS INTEGER) AS bin, count(*) AS c FROM v, r WHERE hi > lo GROUP BY 1),
bins AS (
  SELECT CAST(b AS INTEGER) AS bin FROM r,
    range(CAST(ceil(lo / w - 0.5) AS BIGINT), CAST(ceil(hi / w - 0.5) AS BIGINT) + 1) t(b) WHERE hi > lo
)
SELECT bins.bin, (bins.bin - 0.5) * w AS lower, (bins.bin + 0.5) * w AS upper, CAST(coalesce(c, 0) AS BIGINT) AS count
FROM bins CROSS JOIN r LEFT JOIN binned ON bins.bin = binned.bin
UNION ALL
SELECT 0, lo, lo, cnt FROM r WHERE hi = lo AND cnt > 0"""


HIST_RATINGS_PER_ITEM = _histogram("SELECT log10(count(*)) AS x FROM development GROUP BY item_id")
HIST_ITEM_MEAN = _histogram("SELECT avg(rating) AS x FROM development GROUP BY item_id")
HIST_RATINGS_PER_USER = _histogram("SELECT log10(count(*)) AS x FROM development GROUP BY user_id")
HIST_USER_MEAN = _histogram("SELECT avg(rating) AS x FROM development GROUP BY user_id")
HIST_RATINGS_PER_GENRE = _histogram("SELECT log10(count(*)) AS x FROM development GROUP BY genres")

# -- model -------------------------------------------------------------------

_PLAIN = _fit("plain", "train", (0, 0, 0, 0))
_FIXED = _fit("fixed", "train", (2, 5.25, 4, 340))

ITEM_EFFECT = _WITH_SPLITS + "," + _PLAIN + "\nSELECT item_id, n, effect FROM plain_bi"
USER_EFFECT = _WITH_SPLITS + "," + _PLAIN + "\nSELECT user_id, n, effect FROM plain_bu"
GENRE_EFFECT = _WITH_SPLITS + "," + _PLAIN + "\nSELECT genres, n, effect FROM plain_bg"
TIME_EFFECT = _WITH_SPLITS + "," + _PLAIN + "\nSELECT year_diff, n, effect FROM plain_bt"

_MODEL_LONG = """
SELECT 'item' AS stage, item_id, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS VARCHAR) AS genres,
       CAST(NULL AS INTEGER) AS year_diff, n, effect, mu FROM {p}_bi, {p}_mu
UNION ALL SELECT 'user', NULL, user_id, NULL, NULL, n, effect, mu FROM {p}_bu, {p}_mu
UNION ALL SELECT 'genre', NULL, NULL, genres, NULL, n, effect, mu FROM {p}_bg, {p}_mu
UNION ALL SELECT 'time', NULL, NULL, NULL, year_diff, n, effect, mu FROM {p}_bt, {p}_mu"""

REGULARIZED_EFFECTS = _WITH_SPLITS + "," + _FIXED + _MODEL_LONG.format(p="fixed")

PREDICT_RATINGS = _WITH_SPLITS + "," + _FIXED + """,
scored AS (""" + _score("fixed", "test") + """)
SELECT user_id, item_id, rated_at, rating, pred FROM scored"""

# -- tuning: every penalty refitted and rescored on the test rows ---------------

_SWEEP = r"""
tmu AS (SELECT avg(rating) AS mu FROM train),
grid_small AS (SELECT CAST(range AS DOUBLE) * 0.25 AS penalty FROM range(0, 41)),
grid_time AS (SELECT 300.0 + CAST(range AS DOUBLE) * 10.0 AS penalty FROM range(0, 11)),
s1 AS (SELECT item_id, count(*) AS n, sum(rating - mu) AS s FROM train, tmu GROUP BY item_id),
c1 AS (
  SELECT penalty, count(*) FILTER (WHERE pred IS NULL) AS n_unscored,
         CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((pred - rating) * (pred - rating))) END AS rmse
  FROM (SELECT t.rating, g.penalty, mu + s1.s / (s1.n + g.penalty) AS pred
        FROM test t CROSS JOIN grid_small g CROSS JOIN tmu LEFT JOIN s1 ON t.item_id = s1.item_id)
  GROUP BY penalty
),
l1 AS (SELECT penalty, rmse FROM c1 ORDER BY rmse IS NULL, round(rmse, 12), penalty LIMIT 1),
b1 AS (SELECT item_id, s / (n + (SELECT penalty FROM l1)) AS b FROM s1),
tr1 AS (SELECT t.*, t.rating - mu - b1.b AS r FROM train t CROSS JOIN tmu JOIN b1 ON t.item_id = b1.item_id),
te1 AS (SELECT t.*, mu + b1.b AS p FROM test t CROSS JOIN tmu LEFT JOIN b1 ON t.item_id = b1.item_id),
s2 AS (SELECT user_id, count(*) AS n, sum(r) AS s FROM tr1 GROUP BY user_id),
c2 AS (
  SELECT penalty, count(*) FILTER (WHERE pred IS NULL) AS n_unscored,
         CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((pred - rating) * (pred - rating))) END AS rmse
  FROM (SELECT t.rating, g.penalty, t.p + s2.s / (s2.n + g.penalty) AS pred
        FROM te1 t CROSS JOIN grid_small g LEFT JOIN s2 ON t.user_id = s2.user_id)
  GROUP BY penalty
),
l2 AS (SELECT penalty, rmse FROM c2 ORDER BY rmse IS NULL, round(rmse, 12), penalty LIMIT 1),
b2 AS (SELECT user_id, s / (n + (SELECT penalty FROM l2)) AS b FROM s2),
tr2 AS (SELECT t.* EXCLUDE (r), t.r - b2.b AS r FROM tr1 t JOIN b2 ON t.user_id = b2.user_id),
te2 AS (SELECT t.* EXCLUDE (p), t.p + b2.b AS p FROM te1 t LEFT JOIN b2 ON t.user_id = b2.user_id),
s3 AS (SELECT genres, count(*) AS n, sum(r) AS s FROM tr2 GROUP BY genres),
c3 AS (
  SELECT penalty, count(*) FILTER (WHERE pred IS NULL) AS n_unscored,
         CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((pred - rating) * (pred - rating))) END AS rmse
  FROM (SELECT t.rating, g.penalty, t.p + s3.s / (s3.n + g.penalty) AS pred
        FROM te2 t CROSS JOIN grid_small g LEFT JOIN s3 ON t.genres IS NOT DISTINCT FROM s3.genres)
  GROUP BY penalty
),
l3 AS (SELECT penalty, rmse FROM c3 ORDER BY rmse IS NULL, round(rmse, 12), penalty LIMIT 1),
b3 AS (SELECT genres, s / (n + (SELECT penalty FROM l3)) AS b FROM s3),
tr3 AS (SELECT t.* EXCLUDE (r), t.r - b3.b AS r FROM tr2 t JOIN b3 ON t.genres IS NOT DISTINCT FROM b3.genres),
te3 AS (SELECT t.* EXCLUDE (p), t.p + b3.b AS p FROM te2 t LEFT JOIN b3 ON t.genres IS NOT DISTINCT FROM b3.genres),
s4 AS (SELECT year_diff, count(*) AS n, sum(r) AS s FROM tr3 GROUP BY year_diff),
c4 AS (
  SELECT penalty, count(*) FILTER (WHERE pred IS NULL) AS n_unscored,
         CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((pred - rating) * (pred - rating))) END AS rmse
  FROM (SELECT t.rating, g.penalty, t.p + s4.s / (s4.n + g.penalty) AS pred
        FROM te3 t CROSS JOIN grid_time g LEFT JOIN s4 ON t.year_diff IS NOT DISTINCT FROM s4.year_diff)
  GROUP BY penalty
),
l4 AS (SELECT penalty, rmse FROM c4 ORDER BY rmse IS NULL, round(rmse, 12), penalty LIMIT 1)"""

_TUNED = _WITH_SPLITS + "," + _SWEEP

PENALTY_SWEEP = _TUNED + """
SELECT 'item' AS stage, penalty, n_unscored, rmse FROM c1
UNION ALL SELECT 'user', penalty, n_unscored, rmse FROM c2
UNION ALL SELECT 'genre', penalty, n_unscored, rmse FROM c3
UNION ALL SELECT 'time', penalty, n_unscored, rmse FROM c4"""

TUNE_PENALTIES = _TUNED + """
SELECT 'item' AS stage, 1 AS step, penalty, rmse FROM l1
UNION ALL SELECT 'user', 2, penalty, rmse FROM l2
UNION ALL SELECT 'genre', 3, penalty, rmse FROM l3
UNION ALL SELECT 'time', 4, penalty, rmse FROM l4"""

_TUNED_PENALTIES = tuple(f"(SELECT penalty FROM l{i})" for i in range(1, 5))
_TUNED_FIT = _TUNED + "," + _fit("tuned", "train", _TUNED_PENALTIES) + ",\ntuned_scored AS (" + _score("tuned", "test") + ")"

CLAMPED_RMSE = _TUNED_FIT + """,
c AS (SELECT *, CASE WHEN pred > 5 THEN 5.0 WHEN pred < 0.5 THEN 0.5 ELSE pred END AS cp FROM tuned_scored)
SELECT count(*) AS n, count(*) FILTER (WHERE pred IS NULL) AS n_unscored, min(pred) AS min_pred, max(pred) AS max_pred,
       CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((pred - rating) * (pred - rating))) END AS rmse,
       CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((cp - rating) * (cp - rating))) END AS rmse_clamped
FROM c"""

ROUNDED_RMSE = _TUNED_FIT + """,
c AS (SELECT *, round_even((CASE WHEN pred > 5 THEN 5.0 WHEN pred < 0.5 THEN 0.5 ELSE pred END) / 0.5, 0) * 0.5 AS rp
      FROM tuned_scored)
SELECT count(*) AS n, count(*) FILTER (WHERE pred IS NULL) AS n_unscored,
       CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 THEN sqrt(avg((rp - rating) * (rp - rating))) END AS rmse_rounded
FROM c"""

_PLAIN_SCORED = _PLAIN + ",\nplain_scored AS (" + _score("plain", "test") + ")"

REGULARIZATION_GAIN = _TUNED_FIT + "," + _PLAIN_SCORED + """,
a AS (""" + _rmse_select("plain_scored") + """),
b AS (""" + _rmse_select("tuned_scored") + """)
SELECT a.rmse AS rmse_plain, b.rmse AS rmse_reg, 100 * (1 - b.rmse / a.rmse) AS gain_pct FROM a, b"""

MODEL_LEADERBOARD = _TUNED_FIT + "," + _GUESS + "," + _PLAIN + """,
p1 AS (""" + _score("plain", "test", 1) + """),
p2 AS (""" + _score("plain", "test", 2) + """),
p3 AS (""" + _score("plain", "test", 3) + """),
p4 AS (""" + _score("plain", "test", 4) + """),
steps AS (
  SELECT 1 AS block, 1 AS step, 'Random' AS method, (SELECT sqrt(avg((guess - rating) * (guess - rating))) FROM guesses) AS rmse
  UNION ALL SELECT 1, 2, 'Mean', (SELECT sqrt(avg((mu - rating) * (mu - rating))) FROM test, tmu)
  UNION ALL SELECT 1, 3, 'Movie Effekt', (SELECT rmse FROM (""" + _rmse_select("p1") + """))
  UNION ALL SELECT 1, 4, 'Movie + User Effekt', (SELECT rmse FROM (""" + _rmse_select("p2") + """))
  UNION ALL SELECT 1, 5, 'Movie + User + Genre Effekt', (SELECT rmse FROM (""" + _rmse_select("p3") + """))
  UNION ALL SELECT 1, 6, 'Movie + User + Genre + Time Effekt', (SELECT rmse FROM (""" + _rmse_select("p4") + """))
  UNION ALL SELECT 2, 7, 'Movie Effekt Reg', (SELECT rmse FROM l1)
  UNION ALL SELECT 2, 8, 'Movie + User Effekt Reg', (SELECT rmse FROM l2)
  UNION ALL SELECT 2, 9, 'Movie + User + Genre Effekt Reg', (SELECT rmse FROM l3)
  UNION ALL SELECT 2, 10, 'Movie + User + Genre + Time Effekt Reg', (SELECT rmse FROM l4)
  UNION ALL SELECT 2, 11, 'All Reg + Correction', (
    SELECT CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0
                THEN sqrt(avg(((CASE WHEN pred > 5 THEN 5.0 WHEN pred < 0.5 THEN 0.5 ELSE pred END) - rating)
                              * ((CASE WHEN pred > 5 THEN 5.0 WHEN pred < 0.5 THEN 0.5 ELSE pred END) - rating))) END
    FROM tuned_scored)
)
SELECT CAST(block AS INTEGER) AS block, CAST(step AS INTEGER) AS step, method, rmse,
       100 * (1 - rmse / lag(rmse) OVER (PARTITION BY block ORDER BY step)) AS improvement
FROM steps"""

# -- refit on development, validation ------------------------------------------

_DEV_FIT = _TUNED + "," + _fit("dev", "development", _TUNED_PENALTIES) + """,
val_scored AS (""" + _score("dev", "validation") + """),
val_preds AS (
  SELECT *, pred AS pred_raw, CASE WHEN pred > 5 THEN 5.0 WHEN pred < 0.5 THEN 0.5 ELSE pred END AS pred_clamped
  FROM val_scored
)"""

REFIT_AND_VALIDATE = _DEV_FIT + """
SELECT count(*) AS n, count(*) FILTER (WHERE pred_clamped IS NULL) AS n_unscored,
       (SELECT penalty FROM l1) AS penalty_item, (SELECT penalty FROM l2) AS penalty_user,
       (SELECT penalty FROM l3) AS penalty_genre, (SELECT penalty FROM l4) AS penalty_time,
       CASE WHEN count(*) FILTER (WHERE pred_clamped IS NULL) = 0
            THEN sqrt(avg((pred_clamped - rating) * (pred_clamped - rating))) END AS rmse
FROM val_preds"""

VALIDATION_PREDICTIONS = _DEV_FIT + """
SELECT user_id, item_id, rated_at, rating, pred_raw, pred_clamped AS pred FROM val_preds"""

RMSE_BY_USER_ACTIVITY = _DEV_FIT + """,
activity AS (SELECT user_id, CAST(floor(log10(count(*))) AS INTEGER) AS bucket FROM development GROUP BY user_id)
SELECT bucket, count(*) AS n, count(*) FILTER (WHERE pred_clamped IS NULL) AS n_unscored,
       CASE WHEN count(*) FILTER (WHERE pred_clamped IS NULL) = 0
            THEN sqrt(avg((pred_clamped - rating) * (pred_clamped - rating))) END AS rmse
FROM val_preds v LEFT JOIN activity a ON v.user_id = a.user_id GROUP BY bucket"""

RMSE_BY_ITEM_POPULARITY = _DEV_FIT + """,
popularity AS (SELECT item_id, CAST(floor(log10(count(*))) AS INTEGER) AS bucket FROM development GROUP BY item_id)
SELECT bucket, count(*) AS n, count(*) FILTER (WHERE pred_clamped IS NULL) AS n_unscored,
       CASE WHEN count(*) FILTER (WHERE pred_clamped IS NULL) = 0
            THEN sqrt(avg((pred_clamped - rating) * (pred_clamped - rating))) END AS rmse
FROM val_preds v LEFT JOIN popularity p ON v.item_id = p.item_id GROUP BY bucket"""

RMSE_BY_GENRE = _DEV_FIT + """
SELECT genres, count(*) AS n, count(*) FILTER (WHERE pred_clamped IS NULL) AS n_unscored,
       CASE WHEN count(*) FILTER (WHERE pred_clamped IS NULL) = 0
            THEN sqrt(avg((pred_clamped - rating) * (pred_clamped - rating))) END AS rmse
FROM val_preds GROUP BY genres"""

# -- rating sheets, new users and recommendations ---------------------------------

_SHEETS = r"""
sheet_typed AS (
  SELECT *, trim(rating, ' ') AS rt FROM rating_sheets WHERE item_id IS NOT NULL
),
sheet_valued AS (
  SELECT *, CASE WHEN regexp_full_match(rt, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN TRY_CAST(rt AS DOUBLE) END AS v
  FROM sheet_typed
),
sheet_rows AS (
  SELECT sheet_id, item_id, row_no, title,
         CASE WHEN v >= 0.5 AND v <= 5.0 AND v * 2 = floor(v * 2) THEN v END AS rating, submitted_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sheet_id, item_id ORDER BY row_no) AS rn FROM sheet_valued)
  WHERE rn = 1
)"""

PARSE_RATING_SHEETS = "WITH " + _SHEETS + """
SELECT sheet_id, item_id, row_no, title, rating, submitted_at FROM sheet_rows"""

EXPORT_RATING_SHEET = _BASE + """
SELECT f.item_id, c.title, CAST(NULL AS VARCHAR) AS rating
FROM (SELECT item_id FROM facts GROUP BY item_id HAVING count(*) > 1000) f
LEFT JOIN catalog c ON f.item_id = c.item_id"""

_ONBOARD = _BASE + "," + _SHEETS + r""",
attrs AS (SELECT item_id, max(genres) AS genres, max(release_year) AS release_year FROM facts GROUP BY item_id),
sheet_user AS (
  SELECT sheet_id, (SELECT max(user_id) FROM facts) + dense_rank() OVER (ORDER BY sheet_id) AS user_id
  FROM (SELECT DISTINCT sheet_id FROM sheet_rows)
),
onboarded AS (
  SELECT user_id, item_id, rated_at, rating, genres, release_year, rating_year, year_diff,
         'history' AS source, CAST(NULL AS VARCHAR) AS sheet_id FROM facts
  UNION ALL
  SELECT u.user_id, s.item_id, CAST(NULL AS BIGINT), s.rating, a.genres, a.release_year, 2021, 2021 - a.release_year,
         'sheet', s.sheet_id
  FROM sheet_rows s JOIN sheet_user u ON s.sheet_id = u.sheet_id LEFT JOIN attrs a ON s.item_id = a.item_id
  WHERE s.rating IS NOT NULL
)"""

ONBOARD_USERS = _ONBOARD + """
SELECT user_id, item_id, rated_at, rating, genres, release_year, CAST(rating_year AS INTEGER) AS rating_year,
       CAST(year_diff AS INTEGER) AS year_diff, source, sheet_id FROM onboarded"""

_ONBOARD_FIT = _ONBOARD + "," + _fit("onb", "onboarded", (2, 5.25, 4, 340))

REFIT_WITH_NEW_USERS = _ONBOARD_FIT + _MODEL_LONG.format(p="onb")

NEW_USER_RMSE = _ONBOARD_FIT + """,
rated_scored AS (""" + _score("onb", "(SELECT * FROM onboarded WHERE source = 'sheet')") + """)
SELECT u.sheet_id, u.user_id, count(r.rating) AS n_rated, count(r.rating) FILTER (WHERE r.pred IS NULL) AS n_unscored,
       CASE WHEN count(r.rating) > 0 AND count(r.rating) FILTER (WHERE r.pred IS NULL) = 0
            THEN sqrt(avg((r.pred - r.rating) * (r.pred - r.rating))) END AS rmse
FROM sheet_user u LEFT JOIN rated_scored r ON u.sheet_id = r.sheet_id GROUP BY u.sheet_id, u.user_id"""

RECOMMEND_FOR_SHEETS = _ONBOARD_FIT + """,
cands AS (
  SELECT s.sheet_id, u.user_id, s.item_id, s.title, s.rating, a.genres, 2021 - a.release_year AS year_diff
  FROM sheet_rows s JOIN sheet_user u ON s.sheet_id = u.sheet_id LEFT JOIN attrs a ON s.item_id = a.item_id
),
scored AS (""" + _score("onb", "cands") + """),
clamped AS (
  SELECT *, CASE WHEN pred > 5 THEN 5.0 WHEN pred < 0.5 THEN 0.5 ELSE pred END AS cp FROM scored WHERE pred IS NOT NULL
)
SELECT sheet_id, user_id, item_id, title, rating, cp AS pred, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY sheet_id ORDER BY round(cp, 9) DESC) AS INTEGER) AS rank FROM clamped)
WHERE rank <= 10"""

RECOMMEND_TOP_N_EXISTING_USERS = _BASE + "," + _fit("allf", "facts", (2, 5.25, 4, 340)) + """,
attrs AS (SELECT item_id, max(genres) AS genres, max(release_year) AS release_year, count(*) AS n FROM facts GROUP BY item_id),
popular AS (SELECT * FROM attrs WHERE n > 1000),
pairs AS (
  SELECT u.user_id, p.item_id, p.genres, 2021 - p.release_year AS year_diff
  FROM (SELECT DISTINCT user_id FROM facts) u CROSS JOIN popular p
  WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.user_id = u.user_id AND f.item_id = p.item_id)
),
scored AS (""" + _score("allf", "pairs") + """),
clamped AS (
  SELECT user_id, item_id, CASE WHEN pred > 5 THEN 5.0 WHEN pred < 0.5 THEN 0.5 ELSE pred END AS pred
  FROM scored WHERE pred IS NOT NULL
)
SELECT user_id, item_id, pred, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY user_id ORDER BY round(pred, 9) DESC) AS INTEGER) AS rank FROM clamped)
WHERE rank <= 10"""
