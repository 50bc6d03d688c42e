SELECT column_name, (SELECT count(*) FROM app_users) AS "rows", non_null FROM (
  UNPIVOT (SELECT count(user_id) AS user_id, count(username) AS username, count(display_name) AS display_name,
                  count(organization_name) AS organization_name, count(user_type) AS user_type, count(account_id) AS account_id,
                  count(street) AS street, count(city) AS city, count(state) AS state, count(zip) AS zip, count(email) AS email,
                  count(office_phone) AS office_phone, count(office_fax) AS office_fax, count(referral_source) AS referral_source,
                  count(referral_type) AS referral_type, count(software_vendor) AS software_vendor, count(user_agent) AS user_agent,
                  count(deleted) AS deleted, count(created_on) AS created_on, count(deleted_on) AS deleted_on FROM app_users)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null)
