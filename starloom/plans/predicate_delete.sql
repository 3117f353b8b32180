-- Movement lines whose quantity is not above 1000.00; NULL quantities stay.
SELECT * FROM de10 WHERE NOT coalesce(Y10079 > 1000.00, false)
