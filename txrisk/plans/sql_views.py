"""Reference SQL (DuckDB dialect) for the shared inputs of the jobs.

Each job that has a SQL statement of its result keeps it beside its code as a
constant; these fragments define the common views it builds on, over tables registered
under their own names (``tx_features``, ``tx_classes``, ``tx_scores``, ...). Tests run
the statements in DuckDB and compare them with the Spark jobs.
"""

# White space trimmed around class text before matching it.
_TRIM = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"

CLASS_CODE_SQL = (
    f"CASE lower(regexp_replace(class, {_TRIM}, '', 'g')) "
    "WHEN '1' THEN 1 WHEN '2' THEN 0 WHEN 'unknown' THEN 2 END"
)

CLASS_NAME_SQL = (
    f"CASE lower(regexp_replace(class, {_TRIM}, '', 'g')) "
    "WHEN '1' THEN 'illicit' WHEN '2' THEN 'licit' WHEN 'unknown' THEN 'unknown' END"
)

# tx: one row per transaction; cls: one row per id with an agreed valid class.
TRANSACTIONS_SQL = f"""
fd AS (SELECT DISTINCT * FROM tx_features),
tx AS (SELECT * FROM fd WHERE id IN (SELECT id FROM fd GROUP BY id HAVING COUNT(*) = 1)),
cls AS (
  SELECT txId AS id, MIN(code) AS class
  FROM (SELECT txId, {CLASS_CODE_SQL} AS code FROM tx_classes)
  WHERE code IS NOT NULL
  GROUP BY txId HAVING MIN(code) = MAX(code)
),
prep AS (SELECT tx.id, tx.time_step, cls.class FROM tx LEFT JOIN cls ON tx.id = cls.id),
labelled AS (SELECT id, time_step, class AS label FROM prep WHERE class IN (0, 1))
"""

# cur: latest non-null score per key; ev: current scores of labelled transactions.
EVALUATED_SQL = TRANSACTIONS_SQL + """,
cur AS (
  SELECT model, level, run, txId, arg_max(score, scored_at) AS score, max(scored_at) AS scored_at
  FROM tx_scores WHERE score IS NOT NULL GROUP BY model, level, run, txId
),
runs AS (SELECT DISTINCT model, level, run FROM cur),
ev AS (
  SELECT cur.model, cur.level, cur.run, cur.txId, cur.score, l.time_step, l.label
  FROM cur JOIN labelled l ON cur.txId = l.id
),
cnt AS (
  SELECT model, level, run, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
         COUNT(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
         COUNT(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn,
         COUNT(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
  FROM ev GROUP BY model, level, run
),
thr AS (
  SELECT model, level, run, score AS threshold,
         COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM ev GROUP BY model, level, run, score
),
curve AS (
  SELECT *,
    SUM(pos) OVER (PARTITION BY model, level, run ORDER BY threshold DESC) AS tp,
    SUM(neg) OVER (PARTITION BY model, level, run ORDER BY threshold DESC) AS fp,
    SUM(pos) OVER (PARTITION BY model, level, run) AS P,
    SUM(neg) OVER (PARTITION BY model, level, run) AS N
  FROM thr
)
"""


def with_views(views: str, body: str) -> str:
    return "WITH " + views.strip() + "\n" + body.strip()
