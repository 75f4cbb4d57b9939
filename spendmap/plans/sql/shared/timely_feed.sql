-- Feed lines received from an hour before to a day after their own time.
SELECT * FROM feed
WHERE received_at BETWEEN purchased_at - INTERVAL 1 HOUR AND purchased_at + INTERVAL 24 HOUR
