-- The journey stages.
SELECT * FROM (VALUES
    (1, 'received', 10, true), (2, 'landed', 20, true), (3, 'terms_accepted', 30, true),
    (4, 'statement_required', 40, true), (5, 'provider_a', 50, true), (6, 'provider_b', 50, true),
    (7, 'statement_extracted', 60, true), (8, 'sell_begun', 70, true), (9, 'sell_completed', 80, true),
    (10, 'offer', 90, true), (11, 'offer_accepted', 100, false), (12, 'interstitial', 85, true),
    (13, 'decline', 90, true), (14, 'duplicate_statement', NULL, false), (15, 'statement_refresh', NULL, false),
    (16, 'statement_retry', NULL, false), (17, 'no_primary_income', NULL, false)
) stages(stage_code, stage_label, funnel_order, in_funnel)
