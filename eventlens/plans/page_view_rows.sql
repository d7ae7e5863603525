-- Behavior rows that are page views, unchanged.
SELECT * FROM user_behavior WHERE behavior = 'pv'
