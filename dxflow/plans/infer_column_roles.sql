-- Roles of the prepared columns (id, 20 categoricals, 4 numerics, label, split, load time).
SELECT "column", CAST(position AS INTEGER) AS position, role FROM (VALUES
  ('country', 2, 'categorical'),
  ('gender', 3, 'categorical'),
  ('physical_activity_level', 4, 'categorical'),
  ('smoking_status', 5, 'categorical'),
  ('alcohol_consumption', 6, 'categorical'),
  ('diabetes', 7, 'categorical'),
  ('hypertension', 8, 'categorical'),
  ('cholesterol_level', 9, 'categorical'),
  ('family_history_of_alzheimers', 10, 'categorical'),
  ('depression_level', 11, 'categorical'),
  ('sleep_quality', 12, 'categorical'),
  ('dietary_habits', 13, 'categorical'),
  ('air_pollution_exposure', 14, 'categorical'),
  ('employment_status', 15, 'categorical'),
  ('marital_status', 16, 'categorical'),
  ('genetic_risk_factor__apoe__4_allele_', 17, 'categorical'),
  ('social_engagement_level', 18, 'categorical'),
  ('income_level', 19, 'categorical'),
  ('stress_levels', 20, 'categorical'),
  ('urban_vs_rural_living', 21, 'categorical'),
  ('age', 22, 'numeric'),
  ('education_level', 23, 'numeric'),
  ('bmi', 24, 'numeric'),
  ('cognitive_test_score', 25, 'numeric')
) AS t("column", position, role)
