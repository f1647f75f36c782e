-- uses: signup_feature_pool
SELECT user_id, high_ip_velocity, high_device_velocity, velocity_score FROM signup_feature_pool
