WITH
-- uses: _star
SELECT * FROM dim_channels
