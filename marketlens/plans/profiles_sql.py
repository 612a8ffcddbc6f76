"""Reference SQL (DuckDB dialect) for the investor profile products."""

_NUM = ["age", "income", "investment_horizon", "existing_portfolio_value", "savings_rate"]


def _mode(c: str) -> str:
    return f"""(SELECT {c} FROM (SELECT {c}, count(*) AS k FROM investors
              WHERE {c} IS NOT NULL GROUP BY {c}) ORDER BY k DESC, {c} ASC LIMIT 1)"""


IMPUTED_CTE = """
stats AS (SELECT """ + ", ".join(f"median({c}::DOUBLE) AS m_{c}" for c in _NUM) + """
          FROM investors),
imputed AS (
  SELECT user_id,
    coalesce(age::DOUBLE, m_age) AS age,
    coalesce(income, m_income) AS income,
    coalesce(investment_horizon::DOUBLE, m_investment_horizon) AS investment_horizon,
    coalesce(risk_preference, """ + _mode("risk_preference") + """, 'unknown')
      AS risk_preference,
    coalesce(existing_portfolio_value, m_existing_portfolio_value)
      AS existing_portfolio_value,
    coalesce(savings_rate, m_savings_rate) AS savings_rate,
    coalesce(financial_goals, """ + _mode("financial_goals") + """, 'unknown')
      AS financial_goals
  FROM investors, stats
)"""

IMPUTE_PROFILES_SQL = "WITH " + IMPUTED_CTE + " SELECT * FROM imputed"

_PREF = """CAST(CASE WHEN risk_preference = 'conservative' THEN 0
                  WHEN risk_preference = 'aggressive' THEN 2 ELSE 1 END AS INTEGER)"""

CODES_CTE = IMPUTED_CTE + """,
goals AS (SELECT financial_goals,
                 CAST(row_number() OVER (ORDER BY financial_goals) - 1 AS INTEGER) AS g
          FROM (SELECT DISTINCT financial_goals FROM imputed)),
codes AS (
  SELECT user_id, """ + _PREF + """ AS risk_preference_encoded, g AS financial_goals_encoded
  FROM imputed JOIN goals USING (financial_goals)
)"""

PROFILE_CODES_SQL = "WITH " + CODES_CTE + " SELECT * FROM codes"


def _bins(x: str, edges, labels, name: str) -> str:
    lab = " ".join(f"WHEN {x} > {edges[i]} AND {x} <= {edges[i + 1]} THEN '{labels[i]}'"
                   for i in range(len(labels)))
    code = " ".join(f"WHEN {x} > {edges[i]} AND {x} <= {edges[i + 1]} THEN {i}"
                    for i in range(len(labels)))
    return (f"CASE {lab} END AS {name}, "
            f"CAST(CASE {code} ELSE -1 END AS INTEGER) AS {name}_encoded")


BUCKETS_SELECT = ", ".join([
    _bins("age", [0, 30, 40, 50, 60, 100], ["20s", "30s", "40s", "50s", "60+"], "age_group"),
    _bins("income", [0, 50000, 100000, 150000, 200000, "'Infinity'::DOUBLE"],
          ["Low", "Medium", "High", "Very High", "Ultra High"], "income_group"),
    _bins("investment_horizon", [0, 3, 5, 10, 20, 100],
          ["Short", "Medium", "Long", "Very Long", "Ultra Long"], "horizon_group"),
    _bins("savings_rate", [0, 0.10, 0.15, 0.20, 1.0],
          ["Low", "Medium", "High", "Very High"], "savings_rate_category"),
])

PROFILE_BUCKETS_SQL = "WITH " + IMPUTED_CTE + " SELECT user_id, " + BUCKETS_SELECT + \
    " FROM imputed"


def _c(x: str) -> str:
    return f"least(greatest({x}, 0.0), 1.0)"


SCORES_CTE = IMPUTED_CTE + """,
scored AS (
  SELECT user_id,
    CASE WHEN income = 0 OR existing_portfolio_value / nullif(income, 0) IS NULL THEN 0.0
         ELSE existing_portfolio_value / income END AS portfolio_income_ratio,
    0.25 * """ + _c("1 - (age - 25) / 40") + """
      + 0.20 * """ + _c("(income - 30000) / 170000") + """
      + 0.30 * """ + _c("investment_horizon / 30") + """
      + 0.25 * """ + _PREF + """ / 2 AS risk_score
  FROM imputed
), scores AS (
  SELECT user_id, portfolio_income_ratio, risk_score, """ + _bins(
    "risk_score", [0, 0.4, 0.7, 1.0], ["conservative", "moderate", "aggressive"],
    "risk_level") + """
  FROM scored
)"""

RISK_SCORES_SQL = "WITH " + SCORES_CTE + " SELECT * FROM scores"

_SCALED = _NUM + ["portfolio_income_ratio"]

SCALING_CTE = SCORES_CTE + """,
base AS (SELECT i.user_id, """ + ", ".join(f"i.{c}" for c in _NUM) + """,
                s.portfolio_income_ratio
         FROM imputed i JOIN scores s USING (user_id)),
b AS (SELECT """ + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _SCALED) + """
      FROM base),
scaled AS (
  SELECT user_id, """ + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
    for c in _SCALED) + """
  FROM base, b
)"""

PROFILE_SCALING_SQL = "WITH " + SCALING_CTE + " SELECT * FROM scaled"

RISK_PROFILES_SQL = "WITH " + SCALING_CTE + """,
goals AS (SELECT financial_goals,
                 CAST(row_number() OVER (ORDER BY financial_goals) - 1 AS INTEGER) AS g
          FROM (SELECT DISTINCT financial_goals FROM imputed)),
bucketed AS (SELECT user_id, """ + BUCKETS_SELECT + """ FROM imputed)
SELECT s.user_id, s.age, s.income, s.investment_horizon, i.risk_preference,
       s.existing_portfolio_value, s.savings_rate, i.financial_goals,
       """ + _PREF.replace("risk_preference", "i.risk_preference") + """
         AS risk_preference_encoded,
       g.g AS financial_goals_encoded,
       k.age_group, k.age_group_encoded, k.income_group, k.income_group_encoded,
       k.horizon_group, k.horizon_group_encoded, k.savings_rate_category,
       k.savings_rate_category_encoded,
       s.portfolio_income_ratio, r.risk_score, r.risk_level, r.risk_level_encoded
FROM scaled s JOIN imputed i USING (user_id) JOIN scores r USING (user_id)
     JOIN bucketed k USING (user_id) JOIN goals g ON g.financial_goals = i.financial_goals"""

INFER_PREFERENCE_SQL = """
WITH s AS (
  SELECT user_id,
    0.3 * (1 - (age - 25) / 40) + 0.3 * (income - 30000) / 170000
      + 0.4 * investment_horizon / 30 AS preference_score,
    lower(trim(risk_preference)) AS stated_preference
  FROM investors
)
SELECT user_id, preference_score,
  CASE WHEN preference_score < 0.33 THEN 'conservative'
       WHEN preference_score < 0.67 THEN 'moderate'
       WHEN preference_score IS NOT NULL THEN 'aggressive' END AS inferred_preference,
  stated_preference,
  (CASE WHEN preference_score < 0.33 THEN 'conservative'
        WHEN preference_score < 0.67 THEN 'moderate'
        WHEN preference_score IS NOT NULL THEN 'aggressive' END) = stated_preference AS agrees
FROM s"""

PROJECT_PORTFOLIO_SQL = """
SELECT user_id,
  CASE WHEN age IS NOT NULL AND income IS NOT NULL AND savings_rate IS NOT NULL THEN
    greatest(income * savings_rate * (pow(1.07, greatest(1, age - 25)) - 1) / 0.07, 0.0)
  END AS projected_value,
  existing_portfolio_value
FROM investors"""

RISK_PROFILE_DRIFT_SQL = "WITH " + SCORES_CTE + """,
d AS (
  SELECT i.user_id, lower(trim(i.risk_preference)) AS stated_preference,
    0.3 * (1 - (i.age - 25) / 40) + 0.3 * (i.income - 30000) / 170000
      + 0.4 * i.investment_horizon / 30 AS preference_score,
    s.risk_score, s.risk_level
  FROM imputed i JOIN scores s USING (user_id)
), e AS (
  SELECT *, CASE WHEN preference_score < 0.33 THEN 'conservative'
                 WHEN preference_score < 0.67 THEN 'moderate'
                 WHEN preference_score IS NOT NULL THEN 'aggressive' END
              AS inferred_preference
  FROM d
)
SELECT user_id, stated_preference, inferred_preference, risk_level, preference_score,
  risk_score,
  coalesce(stated_preference = inferred_preference, false) AS matches_inferred,
  coalesce(stated_preference = risk_level, false) AS matches_level,
  NOT coalesce(stated_preference = inferred_preference, false)
    AND NOT coalesce(stated_preference = risk_level, false) AS needs_review
FROM e"""
