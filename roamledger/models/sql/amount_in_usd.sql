-- amount / usd_rate, rounded half away from zero to nine places, in whole billionths.
CAST(
    sign(amount) * sign(usd_rate) * (
        (replace(abs(amount)::VARCHAR, '.', '')::HUGEINT * 1000000000
            + replace(abs(usd_rate)::VARCHAR, '.', '')::HUGEINT // 2)
        // nullif(replace(abs(usd_rate)::VARCHAR, '.', '')::HUGEINT, 0)
    ) AS DECIMAL(38, 0)
) * 0.000000001
