-- uses: checked_requests
SELECT * EXCLUDE (received_at, is_listed) FROM checked_requests
