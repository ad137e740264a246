-- Each list holds the points for a count of 0 to 5, and for any greater one.
-- uses: payment_history_points
SELECT member_id, last_payment_pts, total_payment_pts,
    [800, 250, 250, 100, 100, 100, 750][greatest(least(delinq_2yrs, 6) + 1, 0)] AS delinq_pts,
    [800, 250, 250, 100, 100, 100, 100][greatest(least(pub_rec, 6) + 1, 0)] AS public_records_pts,
    [800, 250, 250, 100, 100, 100, 100][greatest(least(pub_rec_bankruptcies, 6) + 1, 0)]
        AS public_bankruptcies_pts,
    [800, 250, 250, 100, 100, 100, 0][greatest(least(inq_last_6mths, 6) + 1, 0)] AS enq_pts
FROM payment_history_points
JOIN delinquencies USING (member_id)
JOIN record_details USING (member_id)
