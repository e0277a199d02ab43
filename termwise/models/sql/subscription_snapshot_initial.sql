-- The first snapshot: one open version per subscription.
SELECT *, md5(concat(epoch_us(updated_at), '|', subscription_id)) AS scd_id,
       updated_at AS valid_from, NULL::TIMESTAMPTZ AS valid_to
FROM $newest_versions
