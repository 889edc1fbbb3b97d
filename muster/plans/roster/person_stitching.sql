WITH RECURSIVE contacts AS (
    SELECT DISTINCT state, norm_email(email) AS email, norm_phone(phone_number) AS phone
    FROM (SELECT state, email, phone_number FROM user_snapshots
          UNION SELECT state, email, phone_number FROM shift_snapshots)
    WHERE tidy(email) IS NOT NULL
), linking_phones AS (
    SELECT phone FROM contacts WHERE length(phone) = 10 GROUP BY phone HAVING count(DISTINCT email) <= 10
), links AS (
    SELECT DISTINCT a.email, b.email AS other
    FROM linking_phones JOIN contacts AS a USING (phone) JOIN contacts AS b USING (phone)
), reach(email, reached) AS (
    SELECT email, email FROM contacts
    UNION
    SELECT other, reached FROM reach JOIN links USING (email) WHERE reached < other
)
SELECT *, count(DISTINCT email) OVER person AS group_emails, count(DISTINCT state) OVER person AS group_states
FROM (SELECT state, email, min(reached) AS person_key FROM contacts JOIN reach USING (email) GROUP BY ALL)
WINDOW person AS (PARTITION BY person_key)
