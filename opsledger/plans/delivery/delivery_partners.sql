-- bakeries in every city named Vladivostok
SELECT id AS partner_id, chain AS partner_name FROM delivery_partners
WHERE type = 'Пекарня' AND city_id IN (SELECT city_id FROM cities WHERE city_name = 'Владивосток')
