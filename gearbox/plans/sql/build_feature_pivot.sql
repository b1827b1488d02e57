-- Latest build document per vehicle with the smallest feature description per listed group.
WITH l AS (SELECT vin_sk, arg_max(doc, received_ts) AS doc FROM build_docs GROUP BY 1)
SELECT vin_sk, doc.year AS year, doc.model AS model,
       list_min([f.engineer_desc FOR f IN coalesce(doc.features, []) IF f.group_type = 'ENGINE']) AS engine,
       list_min([f.engineer_desc FOR f IN coalesce(doc.features, []) IF f.group_type = 'TRANSMISSION']) AS transmission,
       list_min([f.engineer_desc FOR f IN coalesce(doc.features, []) IF f.group_type = 'DRIVETRAIN']) AS drivetrain
FROM l
