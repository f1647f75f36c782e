-- uses: signup_feature_pool
SELECT user_id, pages_per_minute, form_fill_speed, mouse_density, typing_speed_category, inhuman_typing_speed,
  low_engagement FROM signup_feature_pool
