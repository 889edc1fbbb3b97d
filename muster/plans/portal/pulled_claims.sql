SELECT wins_day, is_newest, as_of_date, state, read_integer(csv['shift_id']) AS shift_id,
       csv['inserted_at'] AS inserted_at, read_date(csv['date']) AS date,
       read_time(csv['start_time']) AS start_time, read_time(csv['end_time']) AS end_time,
       csv['timezone'] AS timezone, csv['locations'] AS locations, csv['county'] AS county,
       csv['first_name'] AS first_name, csv['last_name'] AS last_name, csv['phone_number'] AS phone_number,
       csv['email'] AS email, csv['role'] AS role, csv['source'] AS source
FROM pulled_records
WHERE feed = 'shift_volunteers'
