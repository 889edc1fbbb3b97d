SELECT as_of_date, state, count(*) AS signups, count(DISTINCT training_id) AS trainings,
       count(DISTINCT registration_id) AS registrations, signups - count(schedule_id) AS on_demand,
       signups - count(email) AS without_email, signups - count(signup_date) AS without_signup_date,
       min(signup_date) AS first_signup, max(signup_date) AS last_signup
FROM training_signups
GROUP BY as_of_date, state
