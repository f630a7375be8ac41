-- The service terms: between these clock times, both included, a step is due so many hours after midnight.
SELECT step, service_class, opens::TIME AS opens, closes::TIME AS closes, to_hours(hours) AS due
FROM (VALUES
    ('pickup',     'Sameday', '00:00:00',        '10:29:59.999999', 11),
    ('pickup',     'Sameday', '10:30:00',        '15:59:00',        17),
    ('pickup',     'Sameday', '16:00:00.000001', '24:00:00',        24),
    ('pickup',     'Nextday', '00:00:00',        '15:59:59.999999', 17),
    ('pickup',     'Nextday', '16:00:00.000001', '24:00:00',        24),
    ('delivery',   'Sameday', '00:00:00',        '10:29:59.999999', 24),
    ('delivery',   'Sameday', '11:00:00.000001', '24:00:00',        36),
    ('delivery',   'Nextday', '00:00:00',        '24:00:00',        48),
    ('transfer',   'Sameday', '00:00:00',        '10:29:59.999999', 11),
    ('transfer',   'Sameday', '10:30:00',        '15:59:00',        18),
    ('transfer',   'Sameday', '16:00:00.000001', '24:00:00',        32),
    ('transfer',   'Nextday', '00:00:00',        '15:59:59.999999', 18),
    ('transfer',   'Nextday', '16:00:00.000001', '24:00:00',        32),
    ('redelivery', NULL,      '00:00:00',        '08:59:59.999999', 12),
    ('redelivery', NULL,      '09:00:00',        '15:59:00',        24),
    ('redelivery', NULL,      '16:00:00.000001', '24:00:00',        32)
) bands (step, service_class, opens, closes, hours)
