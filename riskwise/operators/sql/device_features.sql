-- uses: signup_feature_pool
SELECT user_id, f_is_vpn AS is_vpn, is_bot_user_agent, is_mobile, has_empty_user_agent, uncommon_resolution
FROM signup_feature_pool
