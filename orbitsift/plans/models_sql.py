"""DuckDB SQL reference queries for the exactly reproducible results of ``plans.models``."""

from itertools import combinations

_FEATURES = ("h", "h_divd", "diameter", "albedo")

TRAINING_TABLE = """
SELECT id, coalesce(b.albedo, 0) AS albedo, h, h / 5 AS h_divd, diameter, diameter_sigma, epoch,
  if(b.albedo >= 0.25, 1, 0) AS can_be_seen,
  if(b.albedo >= 0.25, 'Moderately Bright', 'Can''t be seen') AS brightness
FROM small_bodies b WHERE h + epoch + diameter + diameter_sigma IS NOT NULL
"""

CLUSTERING_TABLE = """
SELECT id, diameter, e,
  CASE WHEN diameter < 1 THEN 'Small' WHEN diameter < 5 THEN 'Medium'
    WHEN diameter < 10 THEN 'Large' ELSE 'X-Large'
  END AS size_category
FROM small_bodies WHERE diameter IS NOT NULL AND e IS NOT NULL
"""

_EXAMPLES_CTE = f"""
examples AS (
  SELECT *, CAST('0x' || substr(md5('1:' || id), 1, 8) AS BIGINT) / 4294967296 AS u,
    if(u < 0.7, 'training', 'test') AS split, CAST(floor(4 * u) AS INTEGER) AS fold
  FROM ({TRAINING_TABLE})
)"""

SPLIT_AND_FOLDS = f"WITH {_EXAMPLES_CTE} SELECT id, split, fold FROM examples"

ASSEMBLE_FEATURES = f"""
WITH {_EXAMPLES_CTE}
SELECT 'can_be_seen ~ H + H_divd + diameter + albedo' AS formula, id,
  CAST(can_be_seen AS VARCHAR) AS label,
  h AS feature_1, h_divd AS feature_2, diameter AS feature_3, albedo AS feature_4
FROM examples
UNION ALL
SELECT 'can_be_seen ~ H + H_divd + diameter', id, can_be_seen, h, h_divd, diameter, NULL
FROM examples
UNION ALL
SELECT 'size_category ~ diameter + e', id, size_category, diameter, e, NULL, NULL
FROM ({CLUSTERING_TABLE})
"""

UNION_FOLDS = f"""
WITH {_EXAMPLES_CTE}
SELECT held_out_fold, id, fold, albedo, h, h_divd, diameter, diameter_sigma, epoch, can_be_seen
FROM (SELECT *, unnest([0, 1, 2, 3]) AS held_out_fold FROM examples) WHERE fold <> held_out_fold
"""

FEATURE_CORRELATIONS = f"WITH {_EXAMPLES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS bodies,
      if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM examples""" for a, b in combinations(sorted([*_FEATURES, "can_be_seen"]), 2)
)

CLASSIFICATION_METRICS = """
WITH guesses AS (
  SELECT pha, if(moid <= 0.05 AND h <= 22, 'Y', 'N') AS guess
  FROM small_bodies WHERE pha IN ('Y', 'N')
),
counts AS (
  SELECT scope, (SELECT count(*) FROM guesses WHERE pha = scope) AS support,
    (SELECT count(*) FROM guesses WHERE guess = scope) AS guessed,
    (SELECT count(*) FROM guesses WHERE pha = scope AND guess = scope) AS hits
  FROM (VALUES ('Y'), ('N')) t(scope)
),
classes AS (
  SELECT scope, support, hits / greatest(guessed, 1) AS precision_score,
    hits / greatest(support, 1) AS recall_score,
    if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
  FROM counts
),
scopes AS (
  SELECT * FROM classes
  UNION ALL
  SELECT 'weighted', CAST(sum(support) AS BIGINT),
    sum(COLUMNS('_score$') * support) / greatest(sum(support), 1)
  FROM classes
)
SELECT *, (SELECT coalesce(avg(if(pha = guess, 1, 0)), 0) FROM guesses) AS accuracy FROM scopes
"""


def _naive_bayes_ctes(trials_expr: str, holdout_predicate: str) -> str:
    """Build CTEs for each trial's model parameters (``model``) and holdout predictions (``scored``)."""
    return f"""{_EXAMPLES_CTE},
cells AS (
  SELECT trial, id, can_be_seen, {holdout_predicate} AS held_out,
    unnest({list(_FEATURES)}) AS feature, unnest([{", ".join(_FEATURES)}]) AS x
  FROM (SELECT *, unnest({trials_expr}) AS trial FROM examples WHERE least(h, diameter, albedo) >= 0)
),
model AS (
  SELECT trial, can_be_seen, feature, count(*) AS class_rows,
    CAST(sum(count(*)) OVER labels AS BIGINT) AS train_rows,
    ln((count(*) + 1) / (train_rows + count(*) OVER labels)) AS log_prior,
    ln((sum(x) + 1) / (sum(sum(x)) OVER (PARTITION BY trial, can_be_seen) + 4)) AS log_weight
  FROM cells WHERE NOT held_out GROUP BY trial, can_be_seen, feature
  WINDOW labels AS (PARTITION BY trial, feature)
),
scores AS (
  SELECT trial, id, c.can_be_seen, train_rows, m.can_be_seen AS guess,
    min(log_prior) + sum(x * log_weight) AS score
  FROM cells c LEFT JOIN model m USING (trial, feature) WHERE held_out GROUP BY ALL
),
scored AS (
  SELECT trial, id, can_be_seen, train_rows, first(guess ORDER BY score DESC, guess) AS prediction,
    sum(if(guess = 1, score, -score)) AS log_odds
  FROM scores GROUP BY ALL
)"""


_HOLDOUT_CTES = _naive_bayes_ctes("[0]", "split = 'test'")

NAIVE_BAYES_MODEL = f"""
WITH {_HOLDOUT_CTES} SELECT can_be_seen, feature, class_rows, log_prior, log_weight FROM model
"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH {_HOLDOUT_CTES} SELECT id, can_be_seen, prediction, log_odds FROM scored
"""

CROSS_VALIDATE_BAYES = f"""
WITH {_naive_bayes_ctes("[0, 1, 2, 3]", "fold = trial")},
folds AS (
  SELECT trial AS fold, coalesce(min(train_rows), 0) AS train_rows, count(*) AS test_rows,
    count(*) FILTER (prediction = can_be_seen) AS correct, correct / test_rows AS accuracy
  FROM scored GROUP BY trial
)
SELECT *, avg(accuracy) OVER () AS mean_accuracy FROM folds
"""


def _lloyd_iteration_cte(n: int) -> str:
    return f"""
centres_{n + 1} AS MATERIALIZED (
  SELECT start_band, place, coalesce(avg(p.diameter), c.diameter) AS diameter,
    coalesce(avg(p.e), c.e) AS e, count(id) AS members,
    count(*) FILTER (size_category = start_band) AS members_from_band
  FROM centres_{n} c LEFT JOIN (
    SELECT *, list_min(list_transform(centres, lambda t:
      [pow(diameter - t.diameter, 2) + pow(e - t.e, 2), t.place]))[2] AS place
    FROM (SELECT *, (SELECT list(t) FROM centres_{n} t) AS centres FROM points)
  ) p USING (place)
  GROUP BY start_band, place, c.diameter, c.e
)"""


KMEANS_FROM_SIZE_BANDS = f"""
WITH points AS MATERIALIZED ({CLUSTERING_TABLE}),
centres_0 AS (
  SELECT size_category AS start_band, min(diameter) AS place, avg(diameter) AS diameter, avg(e) AS e
  FROM points GROUP BY size_category
),
{",".join(map(_lloyd_iteration_cte, range(20)))}
SELECT * EXCLUDE (place) FROM centres_20
"""

NEAREST_ORBITS = """
WITH points AS (
  SELECT id, neo, a, e, sin(radians(i)) AS s FROM small_bodies WHERE a + e + i IS NOT NULL
),
pairs AS (
  SELECT p.id, q.id AS neighbour_id,
    sqrt(pow(p.a - q.a, 2) + pow(p.e - q.e, 2) + pow(p.s - q.s, 2)) AS distance
  FROM points p JOIN points q ON p.id <> q.id WHERE p.neo = 'Y'
),
nearest AS (
  SELECT id, min({distance: distance, id: neighbour_id}, 5) AS near FROM pairs GROUP BY id
)
SELECT id, CAST(generate_subscripts(near, 1) AS INTEGER) AS neighbour_rank,
  unnest(near).id AS neighbour_id, unnest(near).distance AS distance
FROM nearest
"""
