-- Largest recorded max_post_number setting.
SELECT MAX(value_int) AS max_post_number FROM app_parameters WHERE name = 'max_post_number'
