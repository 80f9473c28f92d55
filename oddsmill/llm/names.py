"""Word lists and patterns for detecting personal names and generating surrogates, by script."""

from __future__ import annotations

from typing import NamedTuple


class ScriptNames(NamedTuple):
    """Space-separated name lists by role. Synthetic names combine ``syllables`` and an ending."""

    common: dict[str, str]
    syllables: str
    endings: dict[str, str]


# Common names that are not also ordinary words. Russian and Greek family names are gendered.
SCRIPTS = {
    "Latin": ScriptNames(
        common={
            "female": "Alice Anna Barbara Camille Carmen Claudia Elena Elizabeth Emily Emma Isabel"
            " Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Monika Olivia Sarah Sofia"
            " Sophie Susan",
            "male": "Andreas Carlos Daniel David Diego George Hans Jacques James Javier Jean John"
            " José Juan Klaus Luis Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas"
            " William",
            "family": "Becker Bennett Castro Dubois Fischer Fletcher Garcia Girard Hoffmann Jensen"
            " Lambert Moreau Morales Navarro Novak Ortega Parker Romano Sullivan Wagner",
        },
        syllables="ba da del dor fa ka kel la lin lo ma mar mi na nor ra ri sa sel ta tor va vi",
        endings={
            "female": "lia na ra",
            "male": "do lan rik",
            "family": "berg ford son",
        },
    ),
    "Cyrillic": ScriptNames(
        common={
            "female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
            "male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Пётр Сергей",
            "family": "Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Соколов",
            "female family": "Волкова Зайцева Козлова Лебедева Морозова Новикова Орлова Соколова",
        },
        syllables="бо ва ве да до за ко ла ле лю ма ми ра ро са све та",
        endings={
            "female": "лина мила на",
            "male": "дим мир слав",
            "family": "лев нов рин",
            "female family": "лева нова рина",
        },
    ),
    "Greek": ScriptNames(
        common={
            "female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία",
            "male": "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης",
            "family": "Αλεξόπουλος Βλάχος Μακρής Παππάς",
            "female family": "Αλεξοπούλου Βλάχου Μακρή Παππά",
        },
        syllables="βα γα δη θε κα κο λα λε μα με νι πα ρο στα τα φι",
        endings={
            "female": "νία ρίνη",
            "male": "νίδας ρίων",
            "family": "δάκης τόπουλος",
            "female family": "δάκη τοπούλου",
        },
    ),
}

# Honorifics by gender, in English, German, French, Spanish, Russian and Greek.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta госпожа г-жа κυρία",
    "male": "Mr Herr Herrn Monsieur Señor Sr господин г-н κύριος",
    "unknown": "Dr Prof",
}

# Suffixes of feminine family names in Russian and Greek.
FEMALE_FAMILY_ENDING = "(?:ова|ева|ёва|ина|ая|[оеё]в(?:у|ой)|ου|ή|η|ά|α)$"

# Typical suffixes of female given names, and common names that this heuristic would misclassify.
FEMALE_ENDING = "(?:a|ah|ine|ette|elle|een|lyn|beth|ie|ice|[аяуюαηή])$"
GENDER_ENDING_EXCEPTIONS = {
    "female": "Abigail Agnes Amy Ann Anne Ashley Beatriz Betty Carol Chloe Claire Dolores Dorothy"
    " Edith Ellen Esther Frances Heather Helen Ingrid Irene Janet Joan Joyce Judith Karen Kate"
    " Kelly Kimberly Lauren Lucy Margaret Megan Mei Miriam Nancy Naomi Nicole Rachel Ruth Sharon",
    "male": "Abdullah Antoine Charlie Eddie Elijah Ezra Isaiah Jeremiah Joshua Krishna Luca"
    " Maurice Mustafa Noah Илья Никита",
}

# Inflectional suffixes of Russian names across the six grammatical cases.
CASE_ENDING = "(?:[ое][йм]|[аеийуыюя])$"

# Name particles, and the subset that only ever connects parts of a personal name.
PARTICLES = "al bin da de del della den der di dos du el ibn la le van von"
UNAMBIGUOUS_PARTICLE = " (?:ibn|van) "

# Typical context after a name: another name part, a line ending, a comma, a possessive or a verb.
PERSON_CONTEXT_PATTERN = (
    r"[,:\n]|\z|['’]s|(?<=\p{Lu})\.| [(<\p{Lu}]| (?:\p{Ll}{3,}(?:ed|ó|л|ла)|became|began|came|did"
    r"|died|gave|got|had|has|is|led|left|lives|made|met|paid|ran|said|saw|says|sent|spoke|told|took"
    r"|was|went|will|won|works|writes|wrote|hat|ist|sagte|war|wurde|dijo|fue|était)(?!\p{L})"
)

# Names that are also ordinary words, so they match only as part of a full name.
AMBIGUOUS_NAMES = (
    "April August Bill Grace Hope June Long Mark May Rose Summer Will Young"
)

# Words that are capitalised only at the start of a sentence or in a headline, in English, German,
# French, Spanish and Russian: function words, greetings, common imperatives, weekdays and months.
COMMON_WORDS = """
    about after again all also although an and another any are as ask at be because before both
    but by call can contact could dear did do does each email even every first for from get had
    has have he hello her here hi his how however if in into is it its just last later let many
    meet more most my next no not now of on once one only or other our out over please read see
    she should since so some tell than thank thanks that the their then there these they this
    those three through to today tomorrow two under until up us was we were what when where which
    while who why with would yes yesterday yet you your
    monday tuesday wednesday thursday friday saturday sunday
    january february march july september october november december
    aber alle als am auch auf aus bei das dem den der des die diese dieser dieses ein eine einen
    er es für gestern hallo heute ich ihr ihre im kein keine liebe lieber mein meine mit nach sein
    seine sie und unser unsere viele vom von vor wenn wir zu zum zur
    au aux avec bonjour ce ces cette cher chère dans de du elle en et il je la le les mais nous par
    pour que qui selon sur un une vous
    al como con del el ella es esta este hola las lo los para pero por se según su una
    вчера для его её если как когда на но он она от по сегодня это
"""
COMMON_WORD_ENDING = r"^\p{L}{4,}(?:ally|ely|ently|ously|ating|[dtz]ed)$"

# Words that indicate a non-person entity: an organisation, location, product or legal text.
NON_PERSON_WORDS = """
    academy act africa agency airport america american angeles association avenue award bank bay
    beach board bridge britain british center centre church city club code college committee
    commons company corp council county court cup data day department east european foundation
    general gmbh great group hospital hotel house inc institute international island istanbul
    İstanbul journal kingdom kong lake law league learning library licence license ltd market
    media ministry mount museum national network new news north ocean office party policy press
    prize project public republic reserved rights river road san school science service services
    society software south square state states street system systems team terms times union united
    university valley version war west world york
"""
NON_PERSON_ENDING = (
    r"^\p{L}{4,}(?:[st]ions?|ments?|ness|ity|logy|ung(?:en)?|[hk]eit|schaft)$"
)
