-- The property table: one row per listing id from its latest document.
WITH p AS (
    SELECT DISTINCT event_id, run_id, url, fetched_at, content
    FROM page_log WHERE handler = 'detail' AND content IS NOT NULL),
t AS (
    SELECT event_id, run_id, fetched_at,
           regexp_extract(content, '<[a-zA-Z][^>]*\sid="listing"[^>]*>') AS tag
    FROM p),
docs AS (
    SELECT event_id, run_id, fetched_at, j, CAST(j ->> '$.id' AS BIGINT) AS doc_id
    FROM (SELECT event_id, run_id, fetched_at,
                 replace(replace(replace(replace(replace(
                   regexp_extract(tag, '\sdata-listing="([^"]*)"', 1),
                   '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&#39;', ''''), '&amp;', '&') AS j
          FROM t)
    WHERE json_valid(j) AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')),
latest AS (
    SELECT * FROM docs
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, event_id DESC) = 1)
SELECT
    doc_id AS id,
    coalesce(CASE WHEN json_type(j, '$.clusterId') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.clusterId' AS BIGINT) END, CASE WHEN json_type(j, '$.property.clusterId') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.property.clusterId' AS BIGINT) END) AS cluster_id,
    coalesce(CASE WHEN json_type(j, '$.locationId') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.locationId' AS BIGINT) END, CASE WHEN json_type(j, '$.property.locationId') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.property.locationId' AS BIGINT) END) AS location_id__id,
    coalesce(CASE WHEN json_type(j, '$.sellerId') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.sellerId' AS BIGINT) END, CASE WHEN json_type(j, '$.property.sellerId') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.property.sellerId' AS BIGINT) END) AS seller_id__id,
    TRY_CAST(coalesce(j ->> '$.property.availableFrom', j ->> '$.availableFrom') AS TIMESTAMP) AS available_from,
    CASE WHEN lower(coalesce(j ->> '$.property.areaSize', j ->> '$.areaSize')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.areaSize', j ->> '$.areaSize')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.areaSize', j ->> '$.areaSize') AS DOUBLE) END AS area_size,
    CASE WHEN lower(coalesce(j ->> '$.property.balconySize', j ->> '$.balconySize')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.balconySize', j ->> '$.balconySize')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.balconySize', j ->> '$.balconySize') AS DOUBLE) END AS balcony_size,
    CASE WHEN lower(coalesce(j ->> '$.property.hasAirConditioner', j ->> '$.hasAirConditioner')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.hasAirConditioner', j ->> '$.hasAirConditioner')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.hasAirConditioner', j ->> '$.hasAirConditioner') AS DOUBLE) END AS has_air_conditioner,
    CASE WHEN lower(coalesce(j ->> '$.property.hasBarrierFreeAccess', j ->> '$.hasBarrierFreeAccess')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.hasBarrierFreeAccess', j ->> '$.hasBarrierFreeAccess')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.hasBarrierFreeAccess', j ->> '$.hasBarrierFreeAccess') AS DOUBLE) END AS has_barrier_free_access,
    CASE WHEN lower(coalesce(j ->> '$.property.hasElevator', j ->> '$.hasElevator')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.hasElevator', j ->> '$.hasElevator')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.hasElevator', j ->> '$.hasElevator') AS DOUBLE) END AS has_elevator,
    CASE WHEN lower(coalesce(j ->> '$.property.hasEquipments', j ->> '$.hasEquipments')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.hasEquipments', j ->> '$.hasEquipments')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.hasEquipments', j ->> '$.hasEquipments') AS DOUBLE) END AS has_equipments,
    CASE WHEN lower(coalesce(j ->> '$.property.hasGardenAccess', j ->> '$.hasGardenAccess')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.hasGardenAccess', j ->> '$.hasGardenAccess')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.hasGardenAccess', j ->> '$.hasGardenAccess') AS DOUBLE) END AS has_garden_access,
    CASE WHEN lower(coalesce(j ->> '$.property.isPetsAllowed', j ->> '$.isPetsAllowed')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.isPetsAllowed', j ->> '$.isPetsAllowed')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.isPetsAllowed', j ->> '$.isPetsAllowed') AS DOUBLE) END AS is_pets_allowed,
    CASE WHEN lower(coalesce(j ->> '$.property.isSmokingAllowed', j ->> '$.isSmokingAllowed')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.isSmokingAllowed', j ->> '$.isSmokingAllowed')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.isSmokingAllowed', j ->> '$.isSmokingAllowed') AS DOUBLE) END AS is_smoking_allowed,
    CASE WHEN lower(coalesce(j ->> '$.property.participatedInThePanelProgram', j ->> '$.participatedInThePanelProgram')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.participatedInThePanelProgram', j ->> '$.participatedInThePanelProgram')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.participatedInThePanelProgram', j ->> '$.participatedInThePanelProgram') AS DOUBLE) END AS participated_in_the_panel_program,
    CASE WHEN lower(coalesce(j ->> '$.property.roomCount', j ->> '$.roomCount')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.roomCount', j ->> '$.roomCount')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.roomCount', j ->> '$.roomCount') AS DOUBLE) END AS room_count,
    CASE WHEN lower(coalesce(j ->> '$.property.smallRoomCount', j ->> '$.smallRoomCount')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.smallRoomCount', j ->> '$.smallRoomCount')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.smallRoomCount', j ->> '$.smallRoomCount') AS DOUBLE) END AS small_room_count,
    CASE WHEN lower(coalesce(j ->> '$.property.yearOfConstruction', j ->> '$.yearOfConstruction')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.yearOfConstruction', j ->> '$.yearOfConstruction')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.yearOfConstruction', j ->> '$.yearOfConstruction') AS DOUBLE) END AS year_of_construction,
    CASE WHEN lower(j ->> '$.property.minimumRentalPeriodMonth') = 'true' THEN 1.0 WHEN lower(j ->> '$.property.minimumRentalPeriodMonth') = 'false' THEN 0.0 ELSE TRY_CAST(j ->> '$.property.minimumRentalPeriodMonth' AS DOUBLE) END AS minimum_rental_period_month,
    CASE WHEN lower(coalesce(j ->> '$.property.isUnincorporatedArea', j ->> '$.isUnincorporatedArea')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.isUnincorporatedArea', j ->> '$.isUnincorporatedArea')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.isUnincorporatedArea', j ->> '$.isUnincorporatedArea') AS DOUBLE) END AS is_unincorporated_area,
    CASE WHEN lower(coalesce(j ->> '$.property.photoCount', j ->> '$.photoCount')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.photoCount', j ->> '$.photoCount')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.photoCount', j ->> '$.photoCount') AS DOUBLE) END AS photo_count,
    CASE WHEN lower(coalesce(j ->> '$.property.gardenSize', j ->> '$.gardenSize')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.gardenSize', j ->> '$.gardenSize')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.gardenSize', j ->> '$.gardenSize') AS DOUBLE) END AS garden_size,
    CASE WHEN lower(coalesce(j ->> '$.property.isBankClaimOffer', j ->> '$.isBankClaimOffer')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.isBankClaimOffer', j ->> '$.isBankClaimOffer')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.isBankClaimOffer', j ->> '$.isBankClaimOffer') AS DOUBLE) END AS is_bank_claim_offer,
    CASE WHEN lower(coalesce(j ->> '$.property.isRentalRightOffer', j ->> '$.isRentalRightOffer')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.isRentalRightOffer', j ->> '$.isRentalRightOffer')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.isRentalRightOffer', j ->> '$.isRentalRightOffer') AS DOUBLE) END AS is_rental_right_offer,
    CASE WHEN lower(coalesce(j ->> '$.property.isOutdated', j ->> '$.isOutdated')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.isOutdated', j ->> '$.isOutdated')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.isOutdated', j ->> '$.isOutdated') AS DOUBLE) END AS is_outdated,
    CASE WHEN lower(coalesce(j ->> '$.property.isActive', j ->> '$.isActive')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.isActive', j ->> '$.isActive')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.isActive', j ->> '$.isActive') AS DOUBLE) END AS is_active,
    CASE WHEN lower(coalesce(j ->> '$.property.lotSize', j ->> '$.lotSize')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.lotSize', j ->> '$.lotSize')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.lotSize', j ->> '$.lotSize') AS DOUBLE) END AS lot_size,
    CASE WHEN lower(coalesce(j ->> '$.property.hasBasement', j ->> '$.hasBasement')) = 'true' THEN 1.0 WHEN lower(coalesce(j ->> '$.property.hasBasement', j ->> '$.hasBasement')) = 'false' THEN 0.0 ELSE TRY_CAST(coalesce(j ->> '$.property.hasBasement', j ->> '$.hasBasement') AS DOUBLE) END AS has_basement,
    j ->> '$.type' AS offer_type,
    coalesce(j ->> '$.property.atticType', j ->> '$.atticType') AS attic_type,
    coalesce(j ->> '$.property.bathroomToiletSeparation', j ->> '$.bathroomToiletSeparation') AS bathroom_toilet_separation,
    coalesce(j ->> '$.property.buildingFloorCount', j ->> '$.buildingFloorCount') AS building_floor_count,
    coalesce(j ->> '$.property.comfortLevel', j ->> '$.comfortLevel') AS comfort_level,
    coalesce(j ->> '$.property.condition', j ->> '$.condition') AS condition,
    coalesce(j ->> '$.property.energyEfficiencyRating', j ->> '$.energyEfficiencyRating') AS energy_efficiency_rating,
    coalesce(j ->> '$.property.withoutGasConnection', j ->> '$.withoutGasConnection') AS without_gas_connection,
    coalesce(j ->> '$.property.energyEfficient', j ->> '$.energyEfficient') AS energy_efficient,
    coalesce(j ->> '$.property.isDeleted', j ->> '$.isDeleted') AS is_deleted,
    coalesce(j ->> '$.property.floor', j ->> '$.floor') AS floor,
    coalesce(j ->> '$.property.furnishment', j ->> '$.furnishment') AS furnishment,
    coalesce(j ->> '$.property.innerHeight', j ->> '$.innerHeight') AS inner_height,
    coalesce(j ->> '$.property.orientation', j ->> '$.orientation') AS orientation,
    coalesce(j ->> '$.property.solarPanel', j ->> '$.solarPanel') AS solar_panel,
    coalesce(j ->> '$.property.subtype', j ->> '$.subtype') AS subtype,
    j ->> '$.property.type' AS type,
    coalesce(j ->> '$.property.commonCharges', j ->> '$.commonCharges') AS common_charges,
    coalesce(j ->> '$.property.averageGasConsumption', j ->> '$.averageGasConsumption') AS average_gas_consumption,
    coalesce(j ->> '$.property.averageElectricConsumption', j ->> '$.averageElectricConsumption') AS average_electric_consumption,
    coalesce(j ->> '$.property.insulation', j ->> '$.insulation') AS insulation,
    coalesce(j ->> '$.property.insulationThickness', j ->> '$.insulationThickness') AS insulation_thickness,
    coalesce(j ->> '$.property.view', j ->> '$.view') AS view,
    coalesce(j ->> '$.property.description', j ->> '$.description') AS description,
    coalesce(j ->> '$.property.referenceId', j ->> '$.referenceId') AS reference_id,
    coalesce(j ->> '$.property.updatedAt', j ->> '$.updatedAt') AS updated_at,
    coalesce(j ->> '$.property.tenderDocument', j ->> '$.tenderDocument') AS tender_document,
    coalesce(j ->> '$.property.operationalCost', j ->> '$.operationalCost') AS operational_cost
FROM latest
