SELECT * FROM edited_codes
