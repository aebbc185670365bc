-- uses: cleaned_rows
SELECT * EXCLUDE (survivor_sk) FROM cleaned_rows WHERE survivor_sk = c_customer_sk
