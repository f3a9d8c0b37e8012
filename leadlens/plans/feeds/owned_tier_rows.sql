-- uses: listed_tier_rows
-- The same rows for reports that go by owner.
SELECT * FROM listed_tier_rows WHERE owner_id NOT IN (22, 24)
