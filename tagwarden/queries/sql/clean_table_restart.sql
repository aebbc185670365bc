-- A resumed job gives what an uninterrupted one gives.
-- uses: clean_table
SELECT * FROM clean_table
