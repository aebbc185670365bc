-- Writing every staged repair back gives what direct repair gives.
-- uses: clean_lov
SELECT * FROM clean_lov
