WITH lines AS (
  SELECT DISTINCT ON (batch_id, line_no) * FROM assessments
), cells AS (
  SELECT site_id, "column", value, lower(replace(replace(value, ' ', ''), chr(160), '')) AS folded
  FROM (UNPIVOT (SELECT site_id, country, gender, physical_activity_level, smoking_status, alcohol_consumption, diabetes,
      hypertension, cholesterol_level, family_history_of_alzheimers, depression_level, sleep_quality, dietary_habits,
      air_pollution_exposure, employment_status, marital_status, genetic_risk_factor__apoe__4_allele_,
      social_engagement_level, income_level, stress_levels, urban_vs_rural_living FROM lines)
    ON COLUMNS(* EXCLUDE site_id) INTO NAME "column" VALUE value)
), ranked AS (
  SELECT "column", value, row_number() OVER (PARTITION BY "column", folded ORDER BY count(*) DESC, value) AS place
  FROM cells GROUP BY "column", value, folded
), per_site AS (
  SELECT site_id, count(*) AS n_values, count(*) FILTER (place > 1) AS n_variants
  FROM cells JOIN ranked USING ("column", value) GROUP BY site_id
)
SELECT site_id, coalesce(n_values, 0) AS n_values, coalesce(n_variants, 0) AS n_variants, n_variants / n_values AS variant_share
FROM (SELECT DISTINCT site_id FROM assessments) LEFT JOIN per_site USING (site_id)
