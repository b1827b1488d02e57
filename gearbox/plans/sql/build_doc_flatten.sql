-- One row per build document, invoice order and feature.
SELECT b.vin_sk, b.received_ts, b.doc.vin AS vin, CAST(try_strptime(b.doc.build_date, '%Y-%m-%d') AS DATE) AS build_date,
       b.doc.year AS year, b.doc.make AS make, b.doc.model AS model, b.doc.plant_name AS plant_name, b.doc.trim AS trim,
       b.doc.dealer.country_code AS country_code, b.doc.configuration.navigation.capable AS navigation_capable,
       b.doc.configuration.telematics.capable AS telematics_capable, b.doc.invoice.currency_code AS currency_code,
       b.doc.invoice.price.msrp AS msrp, o.o.order_code AS order_code, o.o.order_type AS order_type,
       f.f.feature_code AS feature_code, f.f.engineer_desc AS feature_desc, f.f.family_desc AS family_desc, f.f.group_type AS group_type
FROM build_docs b, unnest(b.doc.invoice.orders) AS o(o), unnest(b.doc.features) AS f(f)
