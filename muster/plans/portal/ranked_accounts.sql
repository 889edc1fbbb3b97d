-- Account rows with their normal email. Of any two rows, the newer has the greater recency.
SELECT *,
       norm_email(email) AS person,
       row_number() OVER (ORDER BY as_of_date, id NULLS FIRST, email NULLS FIRST, join_date NULLS FIRST,
           phone_number NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, county NULLS FIRST,
           zip_code NULLS FIRST, source_code NULLS FIRST, regional_admin NULLS FIRST, shifted NULLS FIRST,
           training NULLS FIRST, role NULLS FIRST) AS recency
FROM user_snapshots
