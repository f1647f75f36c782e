-- uses: cohort_conversion
SELECT 'open_rate' AS metric, max(CASE WHEN signup_month = '2024-01' THEN open_rate END) AS m_2024_01, max(CASE WHEN signup_month = '2024-02' THEN open_rate END) AS m_2024_02, max(CASE WHEN signup_month = '2024-03' THEN open_rate END) AS m_2024_03, max(CASE WHEN signup_month = '2024-04' THEN open_rate END) AS m_2024_04, max(CASE WHEN signup_month = '2024-05' THEN open_rate END) AS m_2024_05, max(CASE WHEN signup_month = '2024-06' THEN open_rate END) AS m_2024_06, max(CASE WHEN signup_month = '2024-07' THEN open_rate END) AS m_2024_07, max(CASE WHEN signup_month = '2024-08' THEN open_rate END) AS m_2024_08, max(CASE WHEN signup_month = '2024-09' THEN open_rate END) AS m_2024_09, max(CASE WHEN signup_month = '2024-10' THEN open_rate END) AS m_2024_10, max(CASE WHEN signup_month = '2024-11' THEN open_rate END) AS m_2024_11, max(CASE WHEN signup_month = '2024-12' THEN open_rate END) AS m_2024_12 FROM cohort_conversion
UNION ALL
SELECT 'click_rate' AS metric, max(CASE WHEN signup_month = '2024-01' THEN click_rate END) AS m_2024_01, max(CASE WHEN signup_month = '2024-02' THEN click_rate END) AS m_2024_02, max(CASE WHEN signup_month = '2024-03' THEN click_rate END) AS m_2024_03, max(CASE WHEN signup_month = '2024-04' THEN click_rate END) AS m_2024_04, max(CASE WHEN signup_month = '2024-05' THEN click_rate END) AS m_2024_05, max(CASE WHEN signup_month = '2024-06' THEN click_rate END) AS m_2024_06, max(CASE WHEN signup_month = '2024-07' THEN click_rate END) AS m_2024_07, max(CASE WHEN signup_month = '2024-08' THEN click_rate END) AS m_2024_08, max(CASE WHEN signup_month = '2024-09' THEN click_rate END) AS m_2024_09, max(CASE WHEN signup_month = '2024-10' THEN click_rate END) AS m_2024_10, max(CASE WHEN signup_month = '2024-11' THEN click_rate END) AS m_2024_11, max(CASE WHEN signup_month = '2024-12' THEN click_rate END) AS m_2024_12 FROM cohort_conversion
UNION ALL
SELECT 'trial_rate' AS metric, max(CASE WHEN signup_month = '2024-01' THEN trial_rate END) AS m_2024_01, max(CASE WHEN signup_month = '2024-02' THEN trial_rate END) AS m_2024_02, max(CASE WHEN signup_month = '2024-03' THEN trial_rate END) AS m_2024_03, max(CASE WHEN signup_month = '2024-04' THEN trial_rate END) AS m_2024_04, max(CASE WHEN signup_month = '2024-05' THEN trial_rate END) AS m_2024_05, max(CASE WHEN signup_month = '2024-06' THEN trial_rate END) AS m_2024_06, max(CASE WHEN signup_month = '2024-07' THEN trial_rate END) AS m_2024_07, max(CASE WHEN signup_month = '2024-08' THEN trial_rate END) AS m_2024_08, max(CASE WHEN signup_month = '2024-09' THEN trial_rate END) AS m_2024_09, max(CASE WHEN signup_month = '2024-10' THEN trial_rate END) AS m_2024_10, max(CASE WHEN signup_month = '2024-11' THEN trial_rate END) AS m_2024_11, max(CASE WHEN signup_month = '2024-12' THEN trial_rate END) AS m_2024_12 FROM cohort_conversion
UNION ALL
SELECT 'conversion_rate' AS metric, max(CASE WHEN signup_month = '2024-01' THEN conversion_rate END) AS m_2024_01, max(CASE WHEN signup_month = '2024-02' THEN conversion_rate END) AS m_2024_02, max(CASE WHEN signup_month = '2024-03' THEN conversion_rate END) AS m_2024_03, max(CASE WHEN signup_month = '2024-04' THEN conversion_rate END) AS m_2024_04, max(CASE WHEN signup_month = '2024-05' THEN conversion_rate END) AS m_2024_05, max(CASE WHEN signup_month = '2024-06' THEN conversion_rate END) AS m_2024_06, max(CASE WHEN signup_month = '2024-07' THEN conversion_rate END) AS m_2024_07, max(CASE WHEN signup_month = '2024-08' THEN conversion_rate END) AS m_2024_08, max(CASE WHEN signup_month = '2024-09' THEN conversion_rate END) AS m_2024_09, max(CASE WHEN signup_month = '2024-10' THEN conversion_rate END) AS m_2024_10, max(CASE WHEN signup_month = '2024-11' THEN conversion_rate END) AS m_2024_11, max(CASE WHEN signup_month = '2024-12' THEN conversion_rate END) AS m_2024_12 FROM cohort_conversion
