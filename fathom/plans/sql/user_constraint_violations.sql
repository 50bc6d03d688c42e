WITH v AS (
  SELECT user_id, list_sort(list_filter([
      CASE WHEN NOT coalesce(username IS NOT NULL, false) THEN 'nn_username' END,
      CASE WHEN NOT coalesce(display_name IS NOT NULL, false) THEN 'nn_display_name' END,
      CASE WHEN NOT coalesce(email IS NOT NULL, false) THEN 'nn_email' END,
      CASE WHEN NOT coalesce(deleted_on IS NULL OR deleted_on >= created_on, false) THEN 'ck_deleted_after_created' END,
      CASE WHEN NOT coalesce(NOT deleted OR deleted_on IS NOT NULL, false) THEN 'ck_deleted_dated' END], lambda x: x IS NOT NULL)) AS violations
  FROM app_users
)
SELECT user_id, violations FROM v WHERE len(violations) > 0
