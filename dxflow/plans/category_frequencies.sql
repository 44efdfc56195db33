-- Records per exact value of each categorical feature.
WITH current AS (
  SELECT * FROM assessments
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id DESC, line_no DESC) = 1
),
cells AS (
  SELECT 'country' AS "column", country AS value FROM current
  UNION ALL SELECT 'gender' AS "column", gender AS value FROM current
  UNION ALL SELECT 'physical_activity_level' AS "column", physical_activity_level AS value FROM current
  UNION ALL SELECT 'smoking_status' AS "column", smoking_status AS value FROM current
  UNION ALL SELECT 'alcohol_consumption' AS "column", alcohol_consumption AS value FROM current
  UNION ALL SELECT 'diabetes' AS "column", diabetes AS value FROM current
  UNION ALL SELECT 'hypertension' AS "column", hypertension AS value FROM current
  UNION ALL SELECT 'cholesterol_level' AS "column", cholesterol_level AS value FROM current
  UNION ALL SELECT 'family_history_of_alzheimers' AS "column", family_history_of_alzheimers AS value FROM current
  UNION ALL SELECT 'depression_level' AS "column", depression_level AS value FROM current
  UNION ALL SELECT 'sleep_quality' AS "column", sleep_quality AS value FROM current
  UNION ALL SELECT 'dietary_habits' AS "column", dietary_habits AS value FROM current
  UNION ALL SELECT 'air_pollution_exposure' AS "column", air_pollution_exposure AS value FROM current
  UNION ALL SELECT 'employment_status' AS "column", employment_status AS value FROM current
  UNION ALL SELECT 'marital_status' AS "column", marital_status AS value FROM current
  UNION ALL SELECT 'genetic_risk_factor__apoe__4_allele_' AS "column", genetic_risk_factor__apoe__4_allele_ AS value FROM current
  UNION ALL SELECT 'social_engagement_level' AS "column", social_engagement_level AS value FROM current
  UNION ALL SELECT 'income_level' AS "column", income_level AS value FROM current
  UNION ALL SELECT 'stress_levels' AS "column", stress_levels AS value FROM current
  UNION ALL SELECT 'urban_vs_rural_living' AS "column", urban_vs_rural_living AS value FROM current
)
SELECT "column", value, CAST(count(*) AS BIGINT) AS n FROM cells GROUP BY "column", value
