SELECT 'id' AS key_kind, _id, username, email, image FROM accounts WHERE _id IN (SELECT userid FROM search_log)
UNION ALL
SELECT 'email', _id, username, email, image FROM accounts WHERE email IN (SELECT s.email FROM signups s)
