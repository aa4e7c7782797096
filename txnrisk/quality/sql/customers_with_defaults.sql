-- The sound customer sign-ups, without the ids that are generated for them.
-- uses: quality/sound_signups
SELECT line_id, object ->> 'customer_id' AS given_id, object ->> 'full_name' AS full_name,
    object ->> 'email' AS email, object ->> 'phone' AS phone,
    try_cast(object ->> 'date_of_birth' AS DATE) AS date_of_birth,
    if(json_exists(object, 'kyc_verified'), try_cast(object ->> 'kyc_verified' AS BOOLEAN), false) AS kyc_verified,
    if(json_exists(object, 'created_at'), try_cast(object ->> 'created_at' AS TIMESTAMPTZ), received_at) AS created_at
FROM sound_signups
WHERE target_table = 'customers'
