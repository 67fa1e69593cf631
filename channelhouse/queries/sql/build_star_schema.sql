WITH
-- uses: _star
SELECT * FROM fct_messages
