-- Clean dialler activity in the trailing thirteen months.
-- uses: activity_with_arrival
SELECT * EXCLUDE (known_on) FROM activity_with_arrival
