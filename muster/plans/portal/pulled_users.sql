SELECT wins_day, is_newest, as_of_date, state, pulled_at, read_integer(csv['id']) AS id, csv['email'] AS email,
       csv['join_date'] AS join_date, csv['phone_number'] AS phone_number, csv['first_name'] AS first_name,
       csv['last_name'] AS last_name, csv['county'] AS county, csv['zip_code'] AS zip_code,
       csv['source_code'] AS source_code, csv['regional_admin'] AS regional_admin, csv['shifted'] AS shifted,
       csv['training'] AS training, csv['role'] AS role
FROM pulled_records
WHERE feed = 'users'
