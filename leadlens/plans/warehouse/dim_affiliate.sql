SELECT affiliate_id, name AS affiliate_name, display_name, group_id, group_name, commission_type, commission_value,
       is_internal, is_active, is_deleted, created_utc, modified_utc
FROM affiliates
