-- uses: signup_feature_pool
SELECT user_id, f_email_length AS email_length, is_disposable_email, email_entropy, email_digit_ratio,
  email_special_char_count, has_numeric_suffix, is_common_email_provider FROM signup_feature_pool
