-- uses: signup_feature_pool
SELECT user_id, signup_hour, signup_day_of_week, is_weekend, is_night_signup FROM signup_feature_pool
