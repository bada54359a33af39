-- uses: file_lines
SELECT * EXCLUDE (landed_at, verdict) FROM file_lines WHERE verdict = 'good'
